import pytest

from termloom.llm import sieves
from termloom.llm.sieves import bloom_filtered_lookup
from termloom.operators.joins import BROADCAST_CONFIG_KEY, estimate_size
from termloom.session import with_default_settings
from tests.comparing import assert_same_rows


@pytest.fixture
def sides(spark):
    """Yield a DataFrame with a hot key and a null key, and a lookup table whose Bloom filter has two blocks."""
    df = spark.range(30_000).selectExpr("nullif(if(id % 3 = 0, 0, id), 1) AS key", "id")
    with with_default_settings(spark, {BROADCAST_CONFIG_KEY: 10_000}):
        yield df, estimate_size(
            spark.range(0, 30_000, 10).selectExpr("id AS key", "-id AS value")
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_bloom_filtered_join_matches_regular_join(sides, how):
    df, lookup = sides
    assert not lookup.fits
    joined = bloom_filtered_lookup(df, ["key"], lookup, how)
    plan_above_join = (
        joined._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("SortMergeJoin")[0]
    )
    # Each Bloom filter listed above the sort-merge join must belong to another scan, or it would run after the shuffle.
    assert plan_above_join.count("getbit(") == plan_above_join.count("Range (")
    assert_same_rows(joined, df.join(lookup.frame, "key", how))


def test_bloom_filter_prunes_most_unmatched_rows(sides):
    df, lookup = sides
    unmatched_df = sieves._with_bloom_filter_flag(df, ["key"], lookup).filter(
        "key % 10 <> 0"
    )
    assert unmatched_df.filter("_suspected").count() < unmatched_df.count() / 10
