"""Select the surviving row of each duplicate group on a narrow projection, then filter the full documents.

Rows are keyed by their ID and a hash of their text, so IDs may be null or duplicated.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.llm.sieves import bloom_filtered_lookup
from termloom.operators.joins import SizedFrame, SkewedRows, materialize_sized
from termloom.operators.ranking import top_per_group
from termloom.sources.scratch import materialize

KeepStrategy = Literal["smallest", "largest"]


def row_key() -> Column:
    """Return the composite key of a document row. The key is never null, and null IDs within it compare equal."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("row_key")


def materialize_with_serial(df: DataFrame, label: str) -> DataFrame:
    """Materialize rows with a ``serial`` surrogate key that is unique even for identical rows and stable across reads."""
    return materialize(df.withColumn("serial", F.monotonically_increasing_id()), label)


def select_survivors(
    df: DataFrame, group_cols: Sequence[str], keep: KeepStrategy = "smallest"
) -> SizedFrame:
    """Return ``(*group_cols, n_rows, keeper)`` for each group with more than one row.

    The input must have a ``serial`` column. Null IDs are ranked last.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    doc_id = F.col("row_key.doc_id")
    agg_func, null_order = (
        (F.min, doc_id.isNull()) if keep == "smallest" else (F.max, doc_id.isNotNull())
    )
    survivor = agg_func(
        F.struct(null_order.alias("standing"), "row_key", "serial")
    ).alias("keeper")
    groups = df.groupBy(*group_cols).agg(F.count("*").alias("n_rows"), survivor)
    return materialize_sized(groups.filter("n_rows > 1"), "keepers")


def with_survivors(
    df: DataFrame, group_cols: Sequence[str], groups: SizedFrame
) -> DataFrame:
    """Add ``doc_id``, ``keep_id``, ``group_size`` and ``kept`` from the result of ``select_survivors``."""
    is_singleton = F.col("keeper").isNull()
    dedup_cols = {
        "doc_id": F.col("row_key.doc_id"),
        "keep_id": F.when(is_singleton, F.col("row_key.doc_id")).otherwise(
            F.col("keeper.row_key.doc_id")
        ),
        "group_size": F.coalesce("n_rows", F.lit(1)),
        "kept": is_singleton | (F.col("keeper.serial") == F.col("serial")),
    }
    return (
        SkewedRows(df, group_cols, groups.frame)
        .look_up(groups, "left")
        .withColumns(dedup_cols)
    )


def drop_marked_duplicates(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Drop the documents marked as not kept by the ``(row_key, kept)`` rows of ``keep_flags``.

    Among rows with the same ID and text, at most one survives: the first when ordered by the
    remaining columns cast to string.
    """
    keys_to_filter = keep_flags.groupBy("row_key").agg(
        F.count("*").alias("n_rows"), F.bool_or("kept").alias("one_stays")
    )
    keys_to_filter = materialize_sized(
        keys_to_filter.filter("n_rows > 1 OR NOT one_stays"), "fates"
    )
    keyed_docs = docs.select(row_key(), F.struct("*").alias("row"))
    flagged_docs = bloom_filtered_lookup(
        keyed_docs, ["row_key"], keys_to_filter, "left", keys_to_filter.frame
    )
    survivors = flagged_docs.filter("one_stays IS NULL").select("row")
    if not keys_to_filter.frame.filter("one_stays").isEmpty():
        first_per_key = top_per_group(
            flagged_docs.filter("one_stays"),
            ["row_key"],
            [F.col("row").cast("string")],
            1,
        )
        survivors = survivors.union(first_per_key.select("row"))
    return survivors.select("row.*")
