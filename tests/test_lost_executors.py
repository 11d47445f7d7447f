"""Check that jobs produce correct results after losing shuffle outputs and cached blocks."""

import pytest

from termloom.operators.joins import skew_join
from termloom.queries import batch_search, indexing, overlap
from tests.comparing import assert_same_rows, collect_rows, run_sql


def simulate_executor_loss(spark):
    """Drop all shuffle outputs and cached blocks via the JVM, since local mode has no executors to kill."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark._jsc.getPersistentRDDs().keys()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (overlap.common_words_by_pair, overlap.PAIR_WORDS_SQL),
        (indexing.file_keywords, indexing.KEYWORDS_SQL),
        (batch_search.search_facets, batch_search.FACETS_SQL),
    ],
    ids=["ranks", "top lists", "scores"],
)
def test_result_is_correct_after_executor_loss(spark, sample_dir, query, statement):
    result_df = query(spark, sample_dir)
    simulate_executor_loss(spark)
    assert_same_rows(result_df, collect_rows(run_sql(statement, sample_dir)))


def test_salted_join_is_recomputed_deterministically(
    spark, little_memory, many_partitions
):
    left_df, right_df = (
        spark.range(300).selectExpr("if(id % 3 = 0, 0, id) AS key", f"id AS {name}")
        for name in "ab"
    )
    joined_df = skew_join(left_df, right_df, "key").selectExpr(
        "*", "spark_partition_id()"
    )
    rows_before_loss = joined_df.collect()
    simulate_executor_loss(spark)
    assert len(rows_before_loss) == 100 * 100 + 200
    assert_same_rows(joined_df.collect(), rows_before_loss)
