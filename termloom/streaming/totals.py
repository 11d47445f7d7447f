"""Running counts. Spark's state store holds the totals, and each batch upserts those that changed."""

from __future__ import annotations

from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.functions.dates import utc_day
from termloom.functions.text import split_query_words
from termloom.operators.changes import upsert
from termloom.operators.overlap import count_terms_by_side, shared_terms
from termloom.operators.ranking import top_per_group
from termloom.operators.tokens import tokenize, word_count
from termloom.operators.word_lists import WordList, inline_if_small, remove_stopwords
from termloom.sources.filesystem import PathLike
from termloom.sources.pinning import record_or_validate_settings
from termloom.sources.versions import IncrementalTable
from termloom.streaming.job import StreamJob


class RunningTotals(StreamJob):
    """A streaming aggregation whose updated rows are upserted into a stored table by ``key``.

    A stopword list too large to inline is anti-joined after aggregation, when terms are no longer skewed.
    """

    output_mode = "update"
    key: ClassVar[tuple[str, ...]]
    stored_schema: ClassVar[str]

    def __init__(
        self, spark: SparkSession, root: PathLike, stopwords: WordList | None = None
    ):
        super().__init__(spark, root)
        words = inline_if_small(stopwords)
        record_or_validate_settings(spark, root, stopwords=words)
        self._stopwords, self._long_stop_list = (
            ([], words) if isinstance(words, DataFrame) else (words, None)
        )
        merge = upsert(self.key, [F.desc("batch")])
        self._table = IncrementalTable(
            spark, f"{root}/totals", merge, schema=f"{self.stored_schema}, batch bigint"
        )

    def result(self) -> DataFrame:
        return self._table.read().drop("batch")

    def _tables(self) -> list[IncrementalTable]:
        return [self._table]

    def _absorb(self, batch: DataFrame, batch_number: int) -> None:
        if self._long_stop_list is not None:
            batch = batch.join(self._long_stop_list, "term", "left_anti").select(
                batch.columns
            )
        self._table.update(
            batch.withColumn("batch", F.lit(batch_number).cast("long")), batch_number
        )


class WordCounts(RunningTotals):
    """Counts words in a text stream, such as the lines from ``read_text_stream``."""

    input_schema = "text string"
    key = ("term",)
    stored_schema = "term string, occurrences bigint"

    def _prepare(self, stream: DataFrame) -> DataFrame:
        return word_count(tokenize(stream, "strip", self._stopwords))


class CommonWords(RunningTotals):
    """Counts words common to two streaming inputs. A word seen on only one side is held in the state store."""

    input_schema = "is_left boolean, text string"
    key = ("term",)
    stored_schema = (
        "term string, left_count bigint, right_count bigint, common_count bigint"
    )

    def _prepare(self, stream: DataFrame) -> DataFrame:
        return shared_terms(
            count_terms_by_side(tokenize(stream, "strip", self._stopwords))
        )


class DailyRequestWords(RunningTotals):
    """Counts search requests per word and UTC day. A late-arriving request updates its original day."""

    input_schema = "request_id bigint, requested_at timestamp, logged_at timestamp, query_text string"
    key = ("day", "term")
    stored_schema = "day date, term string, n_requests bigint"

    def top_words(self, n: int) -> DataFrame:
        """Return ``(rank, day, term, n_requests)`` for the ``n`` most searched words of each day."""
        return top_per_group(self.result(), ["day"], [F.desc("n_requests"), "term"], n)

    def _prepare(self, stream: DataFrame) -> DataFrame:
        day = utc_day(F.coalesce("requested_at", "logged_at")).alias("day")
        words = stream.dropDuplicates(["request_id"]).select(
            day, F.explode(split_query_words("query_text")).alias("term")
        )
        return (
            remove_stopwords(words, self._stopwords)
            .groupBy("day", "term")
            .agg(F.count("*").alias("n_requests"))
        )
