"""Load input tables and map column names between the table schemas and the operator schemas."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.functions.dates import utc_month
from termloom.operators.joins import SizedFrame, estimate_size
from termloom.operators.tokens import document_postings
from termloom.operators.weights import normalize, tfidf
from termloom.operators.word_lists import WordList, inline_if_small
from termloom.sources.filesystem import Location, PathLike
from termloom.sources.folders import write_files
from termloom.sources.scratch import materialize, new_scratch_path
from termloom.sources.tables import read_table

LEFT_FOLDER = "input1"
RIGHT_FOLDER = "input2"
MAIN_QUERY = "query.txt"
DEFAULT_COLLECTION = "unfiled"

OPERATOR_COLUMN_NAMES = {
    "file_name": "doc_id",
    "query_file": "query_id",
    "entry": "term",
    "line": "text",
}
REPORT_COLUMN_NAMES = {"doc_id": "file_name", "query_id": "query_file"}


def format_report(df: DataFrame, *columns: str, **renames: str) -> DataFrame:
    """Restore the original ID column names, apply ``old=new`` renames, then select ``columns``."""
    return df.withColumnsRenamed(REPORT_COLUMN_NAMES | renames).select(*columns)


def resolve_output_path(
    spark: SparkSession, output: PathLike | None, label: str
) -> str:
    """Return ``output``, which must not exist yet, or by default a scratch path scoped to the Spark application."""
    return (
        new_scratch_path(spark, label)
        if output is None
        else str(Location(spark, output).require_absent())
    )


class Inputs:
    """Access to the input tables of one data directory and the DataFrames derived from them."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = data_dir

    def table(self, name: str, spread: bool = False) -> DataFrame:
        """Read a table and rename its columns for the operators. See ``read_table`` for ``spread``."""
        return read_table(self._spark, self._data_dir, name, spread).withColumnsRenamed(
            OPERATOR_COLUMN_NAMES
        )

    @cached_property
    def corpus(self) -> DataFrame:
        """The corpus as ``(doc_id, collection, month, text)``, ready to be tokenized."""
        return self._filed(self.table("corpus_files", spread=True))

    @cached_property
    def catalogue(self) -> DataFrame:
        """The corpus metadata as ``(doc_id, collection, month)``."""
        return self._filed(self.table("corpus_files")).drop("text")

    @cached_property
    def lines(self) -> DataFrame:
        """The long texts as ``(doc_id, folder, line_no, text)``, one row per line."""
        return self.table("text_lines", spread=True)

    def folder(self, name: str) -> DataFrame:
        """Return the lines of one input folder."""
        return self.lines.filter(F.col("folder") == name)

    @cached_property
    def sides(self) -> DataFrame:
        """The lines of both inputs as ``(is_left, text)``, read in a single scan."""
        folder = F.col("folder")
        lines = self.lines.filter(folder.isin(LEFT_FOLDER, RIGHT_FOLDER))
        return lines.select((folder == LEFT_FOLDER).alias("is_left"), "text")

    @cached_property
    def stopwords(self) -> WordList:
        """The stopword entries, without normalization."""
        return inline_if_small(self.table("stop_words"))

    @cached_property
    def query(self) -> DataFrame:
        """The entries of the main saved query, without normalization."""
        return self.table("query_lines").filter(F.col("query_id") == MAIN_QUERY)

    @cached_property
    def saved_queries(self) -> SizedFrame:
        """The distinct ``(query_id, term)`` entries of all saved queries."""
        entries = estimate_size(self.table("query_lines").select("query_id", "term"))
        return entries.narrowed(entries.frame.distinct())

    @cached_property
    def query_ids(self) -> DataFrame:
        """The distinct ``query_id`` values of all saved queries."""
        return self.table("query_lines").select("query_id").distinct()

    def postings(self, *extra_cols: str) -> DataFrame:
        """Return the corpus postings as ``(doc_id, *extra_cols, term, tf)``, without materializing them."""
        return document_postings(
            self.corpus.select("doc_id", *extra_cols, "text"), "split", self.stopwords
        )

    def weighted(self, *extra_cols: str) -> DataFrame:
        """Return ``(doc_id, *extra_cols, term, tf, df, tfidf)`` for the corpus, for plans that read it only once."""
        return tfidf(
            materialize(self.postings(*extra_cols), "postings"),
            self.catalogue.count(),
            read_once=True,
        )

    def index(self) -> DataFrame:
        """Return the corpus index as ``(doc_id, term, tf, df, weight)``, without materializing the result."""
        return normalize(
            tfidf(materialize(self.postings(), "postings"), self.catalogue.count())
        )

    def stored_index(self, *extra_cols: str) -> DataFrame:
        """Return the corpus index as ``(doc_id, term, weight, *extra_cols)``, materialized for repeated reads."""
        return materialize(
            self.index().select("doc_id", "term", "weight", *extra_cols), "index"
        )

    def inbox_folder(self) -> str:
        """Restore the upload folder from its table, byte for byte, and return its path."""
        folder = new_scratch_path(self._spark, "inbox")
        write_files(self.table("inbox_files", spread=True), folder)
        return folder

    @staticmethod
    def _filed(files: DataFrame) -> DataFrame:
        collection = F.coalesce("collection", F.lit(DEFAULT_COLLECTION)).alias(
            "collection"
        )
        return files.select(
            "doc_id", collection, utc_month("modified_at").alias("month"), "text"
        )
