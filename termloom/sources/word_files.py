"""Read and write stopword lists and queries as text files. Both readers preserve case."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.functions.text import split_query_words
from termloom.sources.filesystem import PathLike
from termloom.sources.folders import read_text
from termloom.sources.ranked_files import write_lines


def read_word_lines(spark: SparkSession, path: PathLike) -> DataFrame:
    """Read the distinct lines of a file as ``(term)`` rows, without splitting or trimming."""
    return read_text(spark, path).select(F.col("text").alias("term")).distinct()


def read_word_tokens(spark: SparkSession, path: PathLike) -> DataFrame:
    """Read the distinct space-separated words of a file as trimmed, non-empty ``(term)`` rows."""
    return (
        read_text(spark, path)
        .select(F.explode(split_query_words("text")).alias("term"))
        .distinct()
    )


def write_word_lines(words: DataFrame, path: PathLike) -> None:
    """Write the ``term`` column to a sorted text file that ``read_word_lines`` can read."""
    write_lines(words, path, F.col("term"), ["term"])
