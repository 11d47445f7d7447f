"""Stop lists and queries: sets of words matched against terms exactly and case-sensitively."""

from __future__ import annotations

from collections.abc import Collection

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.functions.text import split_query_words
from termloom.operators.joins import skew_join

# Either a collection of strings or a DataFrame with a ``term`` column.
WordList = Collection[str] | DataFrame

MAX_INLINE_WORDS = 5_000
MAX_INLINE_WORD_BYTES = 1_000


def inline_if_small(words: WordList | None) -> list[str] | DataFrame:
    """Return a small word list as Python strings, and a large one as a DataFrame to join with.

    The strings become a literal set in the query plan, which can be used inside array expressions
    and is pushed down to Parquet scans as a filter.
    """
    if isinstance(words, str):
        raise TypeError(
            "a word list is a collection of words or a DataFrame, not a single string"
        )
    if not isinstance(words, DataFrame):
        unique_words = sorted(set(words or ()))
        is_small = len(unique_words) <= MAX_INLINE_WORDS
        return (
            unique_words
            if is_small
            else SparkSession.active().createDataFrame(pa.table({"term": unique_words}))
        )
    terms = words.select("term").dropna()
    short_term = F.when(F.octet_length("term") <= MAX_INLINE_WORD_BYTES, F.col("term"))
    collected = [row[0] for row in terms.select(short_term).take(MAX_INLINE_WORDS + 1)]
    return (
        terms
        if len(collected) > MAX_INLINE_WORDS or None in collected
        else sorted(set(collected))
    )


def split_entries(spark: SparkSession, entries: WordList) -> DataFrame:
    """Split each entry on spaces and trim the words, returning one ``term`` row per word."""
    if not isinstance(entries, DataFrame):
        entries = spark.createDataFrame(
            [(entry,) for entry in inline_if_small(entries)], "term string"
        )
    return entries.withColumn("term", F.explode(split_query_words("term")))


def match_terms(rows: DataFrame, words: WordList) -> DataFrame:
    """Keep the rows whose ``term`` is in ``words``. Duplicate words do not produce duplicate rows."""
    words = inline_if_small(words)
    if isinstance(words, DataFrame):
        return skew_join(rows, words, "term", "left_semi").select(rows.columns)
    return rows.filter(F.col("term").isin(words))


def remove_stopwords(tokens: DataFrame, stopwords: WordList | None) -> DataFrame:
    """Drop the rows whose ``term`` is a stop word, preserving duplicates among the remaining rows."""
    stopwords = inline_if_small(stopwords)
    if not isinstance(stopwords, DataFrame):
        return tokens.filter(~F.col("term").isin(stopwords))
    if tokens.isStreaming:
        return tokens.join(stopwords, "term", "left_anti").select(tokens.columns)
    return skew_join(tokens, stopwords, "term", "left_anti").select(tokens.columns)


def flag_listed_terms(rows: DataFrame, words: WordList) -> DataFrame:
    """Add a boolean ``listed`` column indicating whether the row's ``term`` is in ``words``."""
    words = inline_if_small(words)
    if isinstance(words, DataFrame):
        flagged = skew_join(
            rows, words.distinct().withColumn("listed", F.lit(True)), "term", "left"
        )
        return flagged.select(
            *rows.columns, F.col("listed").isNotNull().alias("listed")
        )
    return rows.withColumn("listed", F.col("term").isin(words))
