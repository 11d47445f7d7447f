"""Schemas and a reader for the Parquet tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.sources.filesystem import Location, PathLike, escape_glob

SCHEMAS = {
    "corpus_files": "file_name string, collection string, modified_at timestamp, text string",
    "documents": "doc_id bigint, text string",
    "text_lines": "file_name string, folder string, line_no bigint, line string",
    "text_pairs": "pair_id bigint, left_file string, right_file string",
    "inbox_files": "path string, modified_at timestamp, content binary",
    "stop_words": "line_no bigint, entry string",
    "query_lines": "query_file string, line_no bigint, entry string",
    "file_changes": (
        "change_id bigint, file_name string, action string, changed_at timestamp, logged_at timestamp, "
        "collection string, text string"
    ),
    "search_requests": "request_id bigint, requested_at timestamp, logged_at timestamp, query_text string",
    "judgments": "judgment_id bigint, query_file string, file_name string, grade int",
    "file_labels": "file_name string, topic string, labelled_at timestamp",
}

# Below this size per core, Spark's input splits are too few or too skewed to keep all cores busy.
MIN_BYTES_PER_CORE = 32 << 20
# Repartition in runs of consecutive rows, which keeps most lines of a text together for partial aggregation.
ROWS_PER_RUN = 128


def read_table(
    spark: SparkSession,
    data_dir: PathLike,
    name: str,
    repartition: bool = False,
    schema: str | None = None,
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``. ``schema`` is required for tables not listed in ``SCHEMAS``.

    Tokenizing costs far more than reading, so with ``repartition`` a table that would leave cores idle
    is repartitioned across all of them. A table with enough files or row groups is never shuffled here.
    """
    location = Location(spark, f"{data_dir}/{name}.parquet")
    df = spark.read.schema(schema or SCHEMAS[name]).parquet(escape_glob(location))
    n_cores = spark.sparkContext.defaultParallelism
    if not repartition or _has_enough_parallelism(df, location, n_cores):
        return df
    return df.repartitionById(
        n_cores, F.expr(f"int(_metadata.row_index div {ROWS_PER_RUN} % {n_cores})")
    )


def _has_enough_parallelism(df: DataFrame, location: Location, n_cores: int) -> bool:
    n_files, n_bytes = location.usage()
    if n_files >= n_cores:
        return True
    # A large file can still be a single row group. Counting non-empty partitions reads no column data.
    return (
        n_bytes >= n_cores * MIN_BYTES_PER_CORE
        and df.select(F.spark_partition_id()).distinct().count() >= n_cores
    )
