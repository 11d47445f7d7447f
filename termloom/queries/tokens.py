"""Tokenization and word count queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termloom.operators import tokens, word_lists
from termloom.queries import sql_parts as sql
from termloom.queries.inputs import Inputs, format_report

STRIP_TOKENS_SQL = (
    f"SELECT file_name, folder, line_no, term FROM {sql.strip_tokens(sql.LINES)}"
)


def tokenize_strip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the long texts, stripping punctuation before removing stop words."""
    inputs = Inputs(spark, data_dir)
    return format_report(
        tokens.tokenize(inputs.lines, "strip", inputs.stopwords),
        "file_name",
        "folder",
        "line_no",
        "term",
    )


SPLIT_TOKENS_SQL = f"SELECT file_name, term FROM {sql.TOKENS}"


def tokenize_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the corpus, splitting on Unicode punctuation after removing stop words."""
    inputs = Inputs(spark, data_dir)
    return format_report(
        tokens.tokenize(inputs.corpus, "split", inputs.stopwords), "file_name", "term"
    )


ASCII_TOKENS_SQL = f"SELECT file_name, term FROM {sql.ascii_tokens('corpus_files')}"


def tokenize_split_ascii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the corpus on ASCII punctuation and symbols, removing stop words before and after the split."""
    inputs = Inputs(spark, data_dir)
    stopwords = word_lists.split_entries(spark, inputs.table("stop_words"))
    return format_report(
        tokens.tokenize(inputs.corpus, "split_ascii", stopwords), "file_name", "term"
    )


STOPWORD_FILTERED_CHUNKS_SQL = f"""
SELECT file_name, term FROM {sql.chunks("corpus_files")} WHERE term NOT IN ({sql.STOP_ENTRIES})"""


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the corpus on whitespace and remove stop words, preserving punctuation."""
    inputs = Inputs(spark, data_dir)
    chunks = tokens.tokenize(inputs.corpus, "whitespace")
    return format_report(
        word_lists.remove_stopwords(chunks, inputs.stopwords), "file_name", "term"
    )


WORD_COUNT_SQL = f"SELECT term, count(*) AS occurrences FROM {sql.strip_tokens(sql.LINES)} GROUP BY term"


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word across all the long texts."""
    inputs = Inputs(spark, data_dir)
    return tokens.word_count(tokens.tokenize(inputs.lines, "strip", inputs.stopwords))


TERM_FREQUENCY_SQL = (
    f"SELECT file_name, term, count(*) AS tf FROM {sql.TOKENS} GROUP BY ALL"
)


def term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return term frequencies per document. All weights are derived from these postings."""
    return format_report(Inputs(spark, data_dir).postings(), "file_name", "term", "tf")
