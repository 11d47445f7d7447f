"""Change feed processing and merge strategies for applying updates to stored tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.operators.joins import estimate_size
from termloom.operators.ranking import top_per_group
from termloom.sources.versions import MergeFunction, append_rows

# Metadata columns that identify a document version.
VERSION_COLUMNS = ("changed_at", "change_id", "deleted")


def as_initial_versions(docs: DataFrame) -> DataFrame:
    """Add version columns that mark documents as initial versions, so that any change supersedes them."""
    return docs.withColumns(
        {
            "changed_at": F.lit(None).cast("timestamp"),
            "change_id": F.lit(None).cast("long"),
            "deleted": F.lit(False),
        }
    )


def latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest ``put`` or ``delete`` per document, replacing ``action`` with a ``deleted`` flag.

    Changes are ordered by ``changed_at``, then ``change_id``, so duplicates and out-of-order arrival
    do not affect the result. Other actions do not modify content and are ignored.
    """
    action = F.col("action")
    versions = changes.filter(action.isin("put", "delete")).withColumn(
        "deleted", action == "delete"
    )
    return latest_versions(versions.drop("action"))


def latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest row per document. Tombstones are kept so a late put cannot restore a deleted document."""
    return _first_per_key(versions, ["doc_id"], _latest_first_order())


def merge_versions(snapshot: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Upsert document versions into a snapshot, keeping the latest version per ``doc_id``."""
    return upsert(["doc_id"], _latest_first_order())(snapshot, updates)


def upsert(key_cols: Sequence[str], order_by: Sequence[Column]) -> MergeFunction:
    """Return a merge function that keeps the first row per key according to ``order_by``.

    Unaffected rows are not shuffled as long as the updated keys are small enough to broadcast.
    """

    def merge(snapshot: DataFrame | None, updates: DataFrame) -> DataFrame:
        if snapshot is None:
            return _first_per_key(updates, key_cols, order_by)
        updated_keys = estimate_size(updates.select(*key_cols).distinct()).hinted
        candidates = snapshot.join(
            updated_keys, list(key_cols), "left_semi"
        ).unionByName(updates)
        return snapshot.join(updated_keys, list(key_cols), "left_anti").unionByName(
            _first_per_key(candidates, key_cols, order_by)
        )

    return merge


def sum_deltas(key_cols: Sequence[str], count_col: str) -> MergeFunction:
    """Return a merge function that adds signed deltas to ``count_col`` and drops keys whose total is 0."""

    def merge(snapshot: DataFrame | None, updates: DataFrame) -> DataFrame:
        return (
            append_rows(snapshot, updates)
            .groupBy(*key_cols)
            .agg(F.sum(count_col).alias(count_col))
            .filter(F.col(count_col) != 0)
        )

    return merge


def _latest_first_order() -> list[Column]:
    return [F.desc_nulls_last("changed_at"), F.desc_nulls_last("change_id")]


def _first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    return top_per_group(df, key_cols, order_by, 1).drop("rank")
