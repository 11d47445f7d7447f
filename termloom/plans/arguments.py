"""Validate and load job inputs: DataFrames, in-memory word lists, or paths to text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termloom.operators.word_lists import WordList, inline_if_small, split_entries
from termloom.sources.filesystem import Location, PathLike
from termloom.sources.folders import read_text
from termloom.sources.word_files import read_word_lines, read_word_tokens


def validate_arguments(spark: SparkSession, output: PathLike, **inputs: object) -> None:
    """Raise an error if a job argument is missing or the output path already exists."""
    missing = [
        name for name, value in {**inputs, "output": output}.items() if value is None
    ]
    if missing:
        raise ValueError(f"missing job argument: {', '.join(missing)}")
    Location(spark, output).require_absent()


def load_lines(spark: SparkSession, source: DataFrame | PathLike) -> DataFrame:
    """Return a DataFrame unchanged, or read the lines of a file or folder into a ``text`` column."""
    return source if isinstance(source, DataFrame) else read_text(spark, source)


def load_word_list(
    spark: SparkSession, source: WordList | PathLike, tokenize: bool = False
) -> list[str] | DataFrame:
    """Load a word list eagerly, so that an unreadable one fails the job before any expensive work.

    Each entry is used verbatim as one word. With ``tokenize``, entries are split on spaces and trimmed.
    """
    if isinstance(source, PathLike):
        source = (
            read_word_tokens(spark, source)
            if tokenize
            else read_word_lines(spark, source)
        )
    elif tokenize:
        source = split_entries(spark, source)
    return inline_if_small(source)
