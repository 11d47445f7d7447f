"""Ranking and top-k operators that never sort an entire table or group in a single task.

Every sort order must be a total order within its group, or tied rows are ranked nondeterministically.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termloom.functions.scores import ranking_order
from termloom.operators.joins import materialize_sized
from termloom.sources.rankings import (
    MAX_PRUNED_K,
    SortOrder,
    Ranking,
    sort_into_partitions,
)
from termloom.sources.scratch import materialize


def with_rank(rows: DataFrame, order: SortOrder, by: Sequence[str] = ()) -> DataFrame:
    """Add a 1-based ``rank`` by ``order`` within each group. The ``by`` columns must be non-null.

    A row's rank is its position within its sorted partition plus its group's row count in earlier
    partitions. The sorted rows are materialized so that both use the same partition boundaries.
    """
    if not by:
        return Ranking.of(rows, order).rows
    sorted_rows = materialize(sort_into_partitions(rows, [*by, *order]), "slices")
    stats = sorted_rows.groupBy(*by, "_slice").agg(
        F.count("*").alias("n_rows"), F.min("_place").alias("first_place")
    )
    with_offsets = sorted_rows.join(
        materialize_sized(_rank_offsets(stats, by), "shifts").hinted, [*by, "_slice"]
    )
    return with_offsets.select(
        (F.col("_place") + F.col("_shift")).alias("rank"), *rows.columns
    )


def top_per_group(
    rows: DataFrame, by: Sequence[str], order: SortOrder, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with their ``rank``.

    Up to ``MAX_PRUNED_K``, each task shuffles at most ``k`` rows per group.
    """
    if k > MAX_PRUNED_K:
        return with_rank(rows, order, by).filter(F.col("rank") <= k)
    if not by:
        return sort_into_partitions(rows, order, k).select(
            (F.col("_place") + 1).alias("rank"), *rows.columns
        )
    ranked = rows.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    )
    return ranked.filter(F.col("rank") <= k).select(
        F.col("rank").cast("long"), *rows.columns
    )


def most_common_order() -> list[Column]:
    """Return the sort order for common words: count descending, then term ascending."""
    return [F.desc("common_count"), F.asc("term")]


def rank_terms(common: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``rank`` to ``(term, common_count)`` rows, highest count first."""
    return with_rank(common, most_common_order(), by)


def rank_documents(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``rank`` to ``(doc_id, score)`` rows, highest score first."""
    return with_rank(scores, ranking_order(), by)


def top_documents(scores: DataFrame, n: int, by: Sequence[str] = ()) -> DataFrame:
    """Return the ``n`` highest-scoring ``(doc_id, score)`` rows with their ``rank``."""
    return top_per_group(scores, by, ranking_order(), n)


def _rank_offsets(partition_stats: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the offset from row position to rank for each group and sorted partition.

    Each window has at most one row per sorted partition.
    """
    n_preceding = F.sum("n_rows").over(
        Window.partitionBy(*by).orderBy("_slice")
    ) - F.col("n_rows")
    return partition_stats.select(
        *by, "_slice", (n_preceding + 1 - F.col("first_place")).alias("_shift")
    )
