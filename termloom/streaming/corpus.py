"""Term counts and document frequencies maintained incrementally from a corpus change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.operators.changes import sum_deltas, latest_versions
from termloom.operators.tokens import unpack_postings
from termloom.operators.weights import with_idf
from termloom.operators.word_lists import WordList
from termloom.plans.maintenance import PostingsStore
from termloom.sources.filesystem import PathLike
from termloom.sources.scratch import materialize
from termloom.sources.versions import IncrementalTable
from termloom.streaming.job import StreamJob

CHANGE_SCHEMA = (
    "change_id bigint, doc_id string, action string, changed_at timestamp, text string"
)

# Real terms are never empty. This sentinel is added to every document, so its document frequency
# equals the corpus size and is committed in the same write as the other frequencies.
DOC_COUNT_SENTINEL = ""


class LivePostings(StreamJob):
    """Maintains ``(doc_id, change_id, term, tf)``. A late-arriving change never overwrites a newer one."""

    input_schema = CHANGE_SCHEMA

    def __init__(
        self,
        spark: SparkSession,
        root: PathLike,
        stopwords: WordList | None,
        profile: str = "split",
    ):
        super().__init__(spark, root)
        self._counts = PostingsStore(spark, f"{root}/counts", stopwords, profile)

    def create(self, docs: DataFrame) -> None:
        """Write the term counts of the initial corpus. Call once, before first starting the job."""
        self._counts.create(docs)

    def result(self) -> DataFrame:
        return unpack_postings(self._counts.documents())

    def _tables(self) -> list[PostingsStore]:
        return [self._counts]

    def _absorb(self, batch: DataFrame, batch_number: int) -> None:
        self._counts.merge(batch, batch_number)


class LiveFrequencies(StreamJob):
    """Maintains ``(term, df, n_docs, idf)``.

    Each batch subtracts the terms of superseded document versions and adds those of the new ones, so
    it writes deltas only for the affected terms and never recounts the corpus.
    """

    input_schema = CHANGE_SCHEMA

    def __init__(
        self,
        spark: SparkSession,
        root: PathLike,
        stopwords: WordList | None,
        profile: str = "split",
    ):
        super().__init__(spark, root)
        self._counts = PostingsStore(spark, f"{root}/counts", stopwords, profile)
        self._frequencies = IncrementalTable(
            spark,
            f"{root}/frequencies",
            sum_deltas(["term"], "df"),
            schema="term string, df bigint",
        )

    def create(self, docs: DataFrame) -> None:
        """Write the counts and frequencies of the initial corpus. Call once, before first starting the job."""
        self._counts.create(docs)
        self._count_initial_corpus()

    def result(self) -> DataFrame:
        frequencies = self._frequencies.read()
        is_sentinel = F.col("term") == DOC_COUNT_SENTINEL
        return with_idf(
            frequencies.filter(~is_sentinel),
            frequencies.filter(is_sentinel).agg(F.sum("df").alias("n_docs")),
        )

    def _tables(self) -> list[IncrementalTable | PostingsStore]:
        return [self._counts, self._frequencies]

    def _count_initial_corpus(self) -> None:
        if not self._frequencies.exists():
            self._frequencies.create(
                _sum_df_deltas(_to_df_deltas(self._counts.documents(), 1))
            )

    def _prepare(self, stream: DataFrame) -> DataFrame:
        # Recover from a ``create`` call that was interrupted between its two writes.
        self._count_initial_corpus()
        return stream

    def _absorb(self, batch: DataFrame, batch_number: int) -> None:
        incoming = self._counts.merge(batch, batch_number)
        # Read the state as of the previous batch so that a replay computes the same deltas.
        before = materialize(
            self._counts.versions_of(incoming, up_to=batch_number - 1),
            "replaced-versions",
        )
        after = latest_versions(before.unionByName(incoming))
        increments = _to_df_deltas(after.filter("NOT deleted"), 1)
        decrements = _to_df_deltas(before.filter("NOT deleted"), -1)
        self._frequencies.update(
            _sum_df_deltas(increments.union(decrements)), batch_number
        )


def _to_df_deltas(documents: DataFrame, sign: int) -> DataFrame:
    terms = F.array_append(
        F.coalesce(F.col("postings.term"), F.array()), DOC_COUNT_SENTINEL
    )
    return documents.select(F.explode(terms).alias("term"), F.lit(sign).alias("df"))


def _sum_df_deltas(deltas: DataFrame) -> DataFrame:
    return sum_deltas(["term"], "df")(None, deltas)
