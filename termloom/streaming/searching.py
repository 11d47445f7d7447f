"""Streaming search: match new documents against saved queries, and new requests against an index."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.functions.scores import SCORE_SCALE, quantize_score
from termloom.operators.bitmaps import count_matches, posting_bitmaps
from termloom.operators.joins import (
    SizedFrame,
    SkewedRows,
    materialize_sized,
    estimate_size,
    prune_scan,
)
from termloom.operators.retrieval import distinct_queries, keyed_requests, top_matches
from termloom.operators.scoring import Queries, score_by_query
from termloom.operators.tokens import document_postings
from termloom.operators.weights import (
    document_frequency,
    compute_posting_weights,
    with_idf,
)
from termloom.operators.word_lists import WordList, inline_if_small
from termloom.sources.filesystem import PathLike
from termloom.sources.index_files import cluster_by_term
from termloom.sources.pinning import record_or_validate_settings
from termloom.sources.scratch import materialize
from termloom.sources.versions import IncrementalTable, VersionedTable
from termloom.streaming.corpus import CHANGE_SCHEMA
from termloom.streaming.job import StreamJob


class QueryAlerts(StreamJob):
    """Appends ``(change_id, query_id, doc_id, score)`` when a put meets the score threshold for a saved query.

    Puts are deduplicated by ``change_id``, so each is scored once. Term weights use the fixed statistics
    of a stored corpus, and out-of-vocabulary terms are ignored. All alerts under one root share the same
    settings: reopening it with different queries or a different threshold is an error.
    """

    input_schema = CHANGE_SCHEMA

    def __init__(
        self,
        spark: SparkSession,
        root: PathLike,
        queries: Queries,
        threshold: float,
        stopwords: WordList | None,
        profile: str = "split",
    ):
        super().__init__(spark, root)
        self._queries = materialize_sized(queries, "queries")
        self._threshold = threshold
        self._stopwords = inline_if_small(stopwords)
        self._profile = profile
        query_terms = self._queries.frame.select("query_id", "term")
        record_or_validate_settings(
            spark,
            root,
            queries=query_terms,
            threshold=threshold,
            stopwords=self._stopwords,
            profile=profile,
        )
        self._vocabulary_table = VersionedTable(spark, f"{root}/vocabulary")
        query_id_type = dict(self._queries.frame.dtypes)["query_id"]
        schema = (
            f"change_id bigint, query_id {query_id_type}, doc_id string, score double"
        )
        self._alerts = IncrementalTable(spark, f"{root}/alerts", schema=schema)

    def create(self, docs: DataFrame) -> None:
        """Write the corpus statistics. Call before first starting the job."""
        postings = document_postings(
            docs.select("doc_id", "text"), self._profile, self._stopwords
        )
        self._vocabulary_table.write(
            with_idf(document_frequency(postings), docs.count()).drop("n_docs")
        )

    def result(self) -> DataFrame:
        return self._alerts.read()

    def _tables(self) -> list[IncrementalTable]:
        return [self._alerts]

    def _prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter("action = 'put'").dropDuplicates(["change_id"])

    def _absorb(self, batch: DataFrame, batch_number: int) -> None:
        new_docs = batch.select(F.struct("change_id", "doc_id").alias("doc_id"), "text")
        postings = self._settle(
            document_postings(new_docs, self._profile, self._stopwords)
        )
        scores = score_by_query(
            compute_posting_weights(postings, self._vocabulary_for(postings)),
            self._queries,
        )
        alerts = scores.filter(
            quantize_score("score") >= round(self._threshold * SCORE_SCALE)
        )
        self._alerts.update(
            alerts.select("doc_id.change_id", "query_id", "doc_id.doc_id", "score"),
            batch_number,
        )

    @cached_property
    def _vocabulary(self) -> SizedFrame:
        return estimate_size(self._vocabulary_table.read())

    def _vocabulary_for(self, postings: DataFrame) -> SizedFrame:
        """Return the vocabulary, filtered to the batch's terms if it is too large to broadcast."""
        if self._vocabulary.fits:
            return self._vocabulary
        batch_terms = materialize_sized(
            postings.select("term").distinct(), "batch-terms"
        )
        return materialize_sized(
            self._vocabulary.frame.join(batch_terms.hinted, "term", "left_semi"),
            "batch-vocabulary",
        )


class RequestAnswers(StreamJob):
    """Appends ``(request_id, n_matches, best_id, best_score)`` exactly once per search request.

    Results are cached by set of query words, so later batches never repeat a search.
    """

    input_schema = "request_id bigint, query_text string"

    def __init__(self, spark: SparkSession, root: PathLike):
        super().__init__(spark, root)
        self._index = VersionedTable(spark, f"{root}/index")
        self._bitmaps = VersionedTable(spark, f"{root}/bitmaps")

    def create(self, index: DataFrame) -> None:
        """Write the search index and its posting bitmaps. Call before first starting the job."""
        stored_index = self._index.write(
            cluster_by_term(index.select("doc_id", "term", "weight"))
        )
        self._bitmaps.write(posting_bitmaps(stored_index).sortWithinPartitions("term"))

    def result(self) -> DataFrame:
        return self._answers.read()

    def _tables(self) -> list[IncrementalTable]:
        return [self._answers, self._findings]

    def _prepare(self, stream: DataFrame) -> DataFrame:
        return keyed_requests(stream.dropDuplicates(["request_id"]))

    def _absorb(self, batch: DataFrame, batch_number: int) -> None:
        requests = self._settle(batch)
        queries = materialize_sized(
            requests.select("query_id", "words").distinct(), "asked"
        )
        query_ids = queries.narrowed(queries.frame.select("query_id"))
        # Read the cache as of the previous batch so that a replay runs the same searches.
        cached = self._findings.read(
            batch_number - 1,
            lambda df: df.join(query_ids.hinted, "query_id", "left_semi"),
        )
        cached = materialize(cached, "known")
        computed = self._findings.update(
            self._search(queries.frame.join(cached, "query_id", "left_anti")),
            batch_number,
        )
        answers = SkewedRows(requests, "query_id").look_up(
            estimate_size(cached.union(computed))
        )
        self._answers.update(
            answers.select("request_id", "n_matches", "best_id", "best_score"),
            batch_number,
        )

    def _search(self, query_words: DataFrame) -> DataFrame:
        """Return ``(query_id, n_matches, best_id, best_score)`` for each ``(query_id, words)`` row."""
        queries = materialize_sized(distinct_queries(query_words), "queries")
        index, bitmaps = (
            prune_scan(table.read(), queries, "term")
            for table in (self._index, self._bitmaps)
        )
        postings = materialize(
            SkewedRows(index, "term").join(queries, "left_semi"), "asked-postings"
        )
        top_hits = top_matches(postings, queries, 1).selectExpr(
            "query_id", "doc_id AS best_id", "score AS best_score"
        )
        results = count_matches(bitmaps, queries).join(top_hits, "query_id")
        return (
            query_words.select("query_id")
            .join(results, "query_id", "left")
            .fillna(0, ["n_matches"])
        )

    @cached_property
    def _answers(self) -> IncrementalTable:
        return self._table_by("request_id bigint", "answers")

    @cached_property
    def _findings(self) -> IncrementalTable:
        return self._table_by("query_id binary", "findings")

    def _table_by(self, key_ddl: str, table_name: str) -> IncrementalTable:
        doc_id_type = dict(self._index.read().dtypes)["doc_id"]
        schema = (
            f"{key_ddl}, n_matches bigint, best_id {doc_id_type}, best_score double"
        )
        return IncrementalTable(
            self._spark, f"{self._root}/{table_name}", schema=schema
        )
