"""Queries that read and validate the upload folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termloom.operators.profiling import check_files
from termloom.queries.inputs import Inputs, resolve_output_path, format_report
from termloom.sources import folders
from termloom.sources.filesystem import PathLike
from termloom.sources.scratch import materialize, store


def read_corpus(
    spark: SparkSession, data_dir: str, output: PathLike | None = None
) -> DataFrame:
    """Load the upload folder into a table with one row per document."""
    docs = folders.read_corpus(spark, Inputs(spark, data_dir).inbox_folder())
    return store(
        format_report(docs, "file_name", "text"),
        resolve_output_path(spark, output, "documents"),
    )


def read_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the upload folder's documents line by line."""
    return format_report(
        folders.read_text(spark, Inputs(spark, data_dir).inbox_folder()),
        "file_name",
        "line",
        text="line",
    )


def corpus_folder_check(
    spark: SparkSession, data_dir: str, output: PathLike | None = None
) -> DataFrame:
    """Return a validation status for every uploaded file, and write the flagged files to a report."""
    data = Inputs(spark, data_dir)
    output = resolve_output_path(spark, output, "flagged-files")
    status_df = materialize(
        check_files(data.table("inbox_files", spread=True), "split", data.stopwords),
        "checked",
    )
    store(status_df.filter("status <> 'ok'"), output)
    return status_df
