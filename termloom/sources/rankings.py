"""Tables that are sorted once and stored in that order.

Rows are range-partitioned into evenly sized, sorted partitions, one part file each. This avoids skew
by splitting large groups and long runs of tied scores. Ranking and ordered exports then need no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.sources.scratch import materialize

# Up to this k, Spark prunes each task's rows to the top k (overall or per group) before the shuffle.
MAX_PRUNED_K = 1_000

SortOrder = Sequence[Column | str]


def sort_into_partitions(
    df: DataFrame, order: SortOrder, n: int | None = None
) -> DataFrame:
    """Sort all rows, or at least the top ``n``, adding a partition ID ``_slice`` and increasing row ID ``_place``."""
    sorted_df = df.orderBy(*order)
    if n is not None and n <= MAX_PRUNED_K:
        sorted_df = sorted_df.limit(n).coalesce(1).sortWithinPartitions(*order)
    return sorted_df.withColumns(
        {"_slice": F.spark_partition_id(), "_place": F.monotonically_increasing_id()}
    )


class Ranking:
    """A ranked view of a stored ``sort_into_partitions`` result, optionally limited to the top ``n`` rows."""

    def __init__(self, sorted_df: DataFrame, n: int | None = None):
        self._slices, self._n = sorted_df, n

    @classmethod
    def of(cls, df: DataFrame, order: SortOrder, n: int | None = None) -> Ranking:
        """Build a ranking by sorting ``df`` and materializing it as an intermediate table."""
        return cls(materialize(sort_into_partitions(df, order, n), "slices"), n)

    @property
    def rows(self) -> DataFrame:
        """The rows with a 1-based ``rank`` column."""
        return self._ranked()

    @property
    def runs(self) -> DataFrame:
        """``rows`` plus ``run``, an ID for the consecutive ranks in one file split. Run IDs sort in rank order."""
        file_and_split = (
            F.col("_place") - F.col("_metadata.row_index"),
            F.col("_metadata.file_block_start"),
        )
        return self._ranked(
            F.concat(
                *(F.lpad(F.hex(column), 16, "0") for column in file_and_split)
            ).alias("run")
        )

    def _ranked(self, *extra_columns: Column) -> DataFrame:
        rank = F.col("_place") + self._shifts[F.col("_slice")]
        ranked_df = self._slices.select(rank.alias("rank"), "*", *extra_columns).drop(
            "_slice", "_place"
        )
        return (
            ranked_df if self._n is None else ranked_df.filter(F.col("rank") <= self._n)
        )

    @cached_property
    def _shifts(self) -> Column:
        """A literal array of per-partition offsets that convert ``_place`` to a global rank."""
        offsets, cumulative_rows = {}, 0
        partition_stats = self._slices.groupBy("_slice").agg(
            F.count("*"), F.min("_place")
        )
        for partition_id, n_rows, min_row_id in sorted(partition_stats.collect()):
            offsets[partition_id] = cumulative_rows + 1 - min_row_id
            cumulative_rows += n_rows
        literals = ", ".join(
            f"{offsets.get(partition_id, 0)}L"
            for partition_id in range(max(offsets, default=0) + 1)
        )
        return F.expr(f"array({literals})")
