"""Score documents against queries.

A document matches if it contains any query term. Its score is the sum of its L2-normalized weights
for the distinct query terms, so it can exceed 1. Matches with score 0 are kept. An ``index``
argument requires a ``weight`` column; a ``weighted`` argument requires only ``tfidf``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termloom.functions.scores import safe_divide
from termloom.operators.joins import (
    SizedFrame,
    SkewedRows,
    materialize_sized,
    skew_join,
)
from termloom.operators.weights import normalize_listed_terms
from termloom.operators.word_lists import WordList, flag_listed_terms, match_terms
from termloom.sources.scratch import materialize

# A batch of queries, as distinct ``(query_id, term)`` rows.
Queries = DataFrame | SizedFrame


def relevance(index: DataFrame, query: WordList) -> DataFrame:
    """Return ``(doc_id, score)`` for a single query, using a normalized index."""
    return (
        match_terms(index, query).groupBy("doc_id").agg(F.sum("weight").alias("score"))
    )


def score_documents(
    weighted: DataFrame, query: WordList, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``(*by, doc_id, score)`` for a single query, without building the index.

    One aggregation computes both the norm and the matched weight, so it shuffles one row per
    document rather than one per posting.
    """
    tfidf_col = F.col("tfidf")
    doc_sums = (
        flag_listed_terms(weighted, query)
        .groupBy(*by, "doc_id")
        .agg(
            F.sum(F.when(F.col("listed"), tfidf_col)).alias("matched"),
            F.sum(tfidf_col * tfidf_col).alias("squares"),
        )
    )
    score = safe_divide(F.col("matched"), F.sqrt("squares"))
    return doc_sums.filter(F.col("matched").isNotNull()).select(
        *by, "doc_id", score.alias("score")
    )


def relevance_by_query(index: DataFrame, queries: Queries) -> DataFrame:
    """Return ``(query_id, doc_id, score, n_matched)`` for a batch of queries, using a normalized index."""
    return _aggregate_scores(skew_join(index, queries, "term"))


def score_by_query(
    weighted: DataFrame, queries: Queries, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``(query_id, *by, doc_id, score, n_matched)`` for a batch of queries, scanning ``weighted`` once."""
    queries = materialize_sized(queries, "queries")

    def prepare_for_join(rows: DataFrame) -> SkewedRows:
        # When the queries are too large to broadcast, the join scans the other side several times.
        return SkewedRows(
            rows if queries.fits else materialize(rows, "postings"), "term"
        )

    query_terms = queries.narrowed(
        queries.frame.select("term").distinct().withColumn("listed", F.lit(True))
    )
    matches = normalize_listed_terms(
        prepare_for_join(weighted).look_up(query_terms, "left"), by
    )
    return _aggregate_scores(prepare_for_join(matches).join(queries), by)


def score_all_terms(weighted: DataFrame, queries: Queries) -> DataFrame:
    """Return ``(query_id, doc_id, score)`` for the documents that contain every non-empty term of a query."""
    queries = materialize_sized(queries, "queries")
    term_counts = (
        queries.frame.filter(F.col("term") != "")
        .groupBy("query_id")
        .agg(F.count("*").alias("n_matched"))
    )
    scores = score_by_query(weighted, queries)
    return skew_join(
        scores, queries.narrowed(term_counts), ["query_id", "n_matched"], "left_semi"
    ).drop("n_matched")


def explain_scores(weighted: DataFrame, query: WordList) -> DataFrame:
    """Return each matched posting with its ``weight``, its document's ``score`` and its ``share`` of that score."""
    matches = normalize_listed_terms(
        flag_listed_terms(weighted, query), carried=["tf", "df"]
    )
    scored = matches.withColumn(
        "score", F.sum("weight").over(Window.partitionBy("doc_id"))
    )
    return scored.withColumn("share", F.try_divide("weight", "score"))


def _aggregate_scores(matches: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    aggregates = [F.sum("weight").alias("score"), F.count("*").alias("n_matched")]
    return matches.groupBy("query_id", *by, "doc_id").agg(*aggregates)
