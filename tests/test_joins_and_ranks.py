"""Test the join and ranking operators that mitigate data skew from hot keys."""

import random

import pytest
from pyspark.sql import functions as F

from termloom.operators import ranking
from termloom.operators.joins import (
    BROADCAST_CONFIG_KEY,
    BYTES_PER_HOT_KEY,
    materialize_sized,
    estimate_size,
    skew_join,
)
from termloom.operators.ranking import (
    rank_documents,
    top_documents,
    top_per_group,
    with_rank,
)
from termloom.session import with_default_settings
from tests.comparing import assert_same_rows, collect_rows


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which half of the rows have key 0 and a few have a null key."""
    key = F.when(F.col("id") % 2 == 0, 0).when(
        F.col("id") % 101 != 0, F.col("id") % 900
    )
    return spark.range(4_000, numPartitions=8).select(key.alias("key"), "id")


def make_skewed_df(spark, n_keys, n_hot_rows):
    values_df = spark.range(1 - n_hot_rows, n_keys).toDF("value")
    return values_df.select(F.greatest("value", F.lit(0)).alias("key"), "value")


def compute_checksum(df):
    return collect_rows(df.agg(F.count("*"), F.sum(F.hash("*").cast("long"))))


def max_partition_size(df):
    return max(
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    "n_hot_partners", [0, 1, 100], ids=["unmatched", "broadcast head", "salted"]
)
def test_skew_join_matches_regular_join(
    spark, skewed, little_memory, how, n_hot_partners
):
    right_df = make_skewed_df(spark, 600, n_hot_partners)
    assert not estimate_size(right_df).fits
    assert compute_checksum(
        skew_join(skewed, right_df, "key", how)
    ) == compute_checksum(skewed.join(right_df, "key", how))


@pytest.mark.parametrize("n_hot_partners", [1, 100], ids=["broadcast head", "salted"])
def test_hot_key_is_spread_across_partitions(
    spark, skewed, little_memory, many_partitions, n_hot_partners
):
    right_df = make_skewed_df(spark, 900, n_hot_partners)
    joined_df = skew_join(skewed, right_df, "key")
    assert max_partition_size(skewed.join(right_df, "key")) > joined_df.count() / 2
    assert max_partition_size(joined_df) < joined_df.count() / 4


@pytest.mark.parametrize("how", ["inner", "left"])
def test_right_side_hot_key_is_spread_across_partitions(
    spark, little_memory, many_partitions, how
):
    left_df = spark.range(400).selectExpr("nullif(id, 7) AS key", "id")
    right_df = make_skewed_df(spark, 300, 2_000)
    joined_df = skew_join(left_df, right_df, "key", how)
    assert compute_checksum(joined_df) == compute_checksum(
        left_df.join(right_df, "key", how)
    )
    assert max_partition_size(joined_df) < joined_df.count() / 4


def test_high_fanout_key_is_spread_across_partitions(spark, many_partitions):
    left_df = spark.range(3_000).selectExpr("if(id < 90, 0, id) AS key", "id")
    with with_default_settings(spark, {BROADCAST_CONFIG_KEY: 100 * BYTES_PER_HOT_KEY}):
        joined_df = skew_join(left_df, make_skewed_df(spark, 3_000, 90), "key")
    assert joined_df.count() == 90 * 90 + 2_910
    assert max_partition_size(joined_df) < joined_df.count() / 4


def test_semi_join_with_duplicate_right_keys_spreads_identical_rows(
    spark, skewed, little_memory, many_partitions
):
    matched_df = skew_join(
        skewed.select("key"), make_skewed_df(spark, 900, 100), "key", "left_semi"
    )
    assert max_partition_size(matched_df) < matched_df.count() / 4


def test_hot_keys_match_join_keys_of_wider_type(spark, skewed, little_memory):
    left_df = skewed.withColumn("key", F.col("key").cast("int"))
    right_df = make_skewed_df(spark, 600, 1)
    assert compute_checksum(skew_join(left_df, right_df, "key")) == compute_checksum(
        left_df.join(right_df, "key")
    )


def test_partitioning_is_stable_when_float_sum_is_recomputed(
    spark, skewed, little_memory, many_partitions
):
    def compute_partition_checksum(score):
        joined_df = skew_join(
            skewed.withColumn("score", F.lit(score)),
            make_skewed_df(spark, 600, 100),
            "key",
        )
        return compute_checksum(
            joined_df.select("id", "value", F.spark_partition_id().alias("task"))
        )

    assert compute_partition_checksum(0.1 + 0.2 + 0.3) == compute_partition_checksum(
        0.3 + 0.2 + 0.1
    )


def test_size_estimate_accounts_for_long_and_nested_values(spark):
    long_text = F.repeat(F.lit("é"), 1_000)
    for value in (long_text, F.struct(long_text), F.array(F.struct(long_text))):
        sized = materialize_sized(
            spark.range(10).select(value.alias("value")), "values"
        )
        assert sized.n_rows == 10 and 20_000 < sized.n_bytes < 22_000


@pytest.fixture(scope="module")
def scored_rows():
    """Return scored rows with about half in one group and about half of the scores tied."""
    rng = random.Random(1)
    groups = [rng.choice([0, rng.randrange(40)]) for _ in range(3_000)]
    return [
        (group, str(rng.random()), rng.choice([0.5, rng.random()])) for group in groups
    ]


def expected_ranks(rows, grouped):
    groups = {}
    for row in sorted(rows, key=lambda row: (-round(row[2], 6), row[1])):
        groups.setdefault(row[0] if grouped else None, []).append(row)
    return [
        (rank, *row)
        for group_rows in groups.values()
        for rank, row in enumerate(group_rows, 1)
    ]


@pytest.mark.parametrize("by", [[], ["group"]], ids=["overall", "per group"])
def test_ranks_are_consecutive_across_partitions(
    spark, scored_rows, many_partitions, by
):
    scores_df = spark.createDataFrame(
        scored_rows, "group int, doc_id string, score double"
    )
    expected = expected_ranks(scored_rows, bool(by))
    assert_same_rows(rank_documents(scores_df, by), expected)
    assert_same_rows(
        top_documents(scores_df, 7, by), [row for row in expected if row[0] <= 7]
    )


def test_skewed_group_is_ranked_across_partitions(skewed, many_partitions):
    assert max_partition_size(with_rank(skewed.dropna(), ["id"], ["key"])) < 1_000


def test_top_per_group_with_k_above_pruning_limit(spark, monkeypatch):
    monkeypatch.setattr(ranking, "MAX_PRUNED_K", 1)
    df = spark.range(6).select((F.col("id") % 2).alias("group"), "id")
    assert_same_rows(
        top_per_group(df, ["group"], ["id"], 2),
        [(1, 0, 0), (2, 0, 2), (1, 1, 1), (2, 1, 3)],
    )


def test_floating_point_error_does_not_break_ties(spark):
    scores_df = spark.createDataFrame(
        [("😀", 0.1 + 0.2), ("￮", 0.3), ("a", 0.299999)], "doc_id string, score double"
    )
    assert [row.doc_id for row in sorted(rank_documents(scores_df).collect())] == [
        "￮",
        "😀",
        "a",
    ]
