"""Persist the TF-IDF index as a Parquet table that later sessions can search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termloom.sources.filesystem import Location, PathLike, escape_glob
from termloom.sources.versions import SUCCESS_MARKER_OPTIONS, has_success_marker


def cluster_by_term(index: DataFrame) -> DataFrame:
    """Sort by term so that searches can skip the row groups of other terms.

    Including the document ID in the range partitioning key spreads very common terms across several files.
    """
    return index.orderBy("term", "doc_id")


def save_index(index: DataFrame, path: PathLike) -> None:
    """Write rows keyed by ``(doc_id, term)``, such as weights or counts. The path must not already exist."""
    target = Location(index.sparkSession, path).require_absent()
    cluster_by_term(index).write.options(**SUCCESS_MARKER_OPTIONS).parquet(str(target))


def load_index(spark: SparkSession, path: PathLike) -> DataFrame:
    """Load an index written by ``save_index``. Reject incomplete writes, which would silently omit terms."""
    folder = Location(spark, path).require_present()
    if not has_success_marker(folder):
        raise ValueError(f"the index was not written to its end: {folder}")
    return spark.read.parquet(escape_glob(folder))
