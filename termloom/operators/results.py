"""Search result presentation and evaluation: snippets, facets, ranking drift and ranking quality."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.functions.text import LINE_END
from termloom.operators.joins import materialize_sized, skew_join
from termloom.operators.ranking import (
    rank_documents,
    top_documents,
    top_per_group,
    with_rank,
)
from termloom.operators.scoring import Queries
from termloom.operators.tokens import tokenize
from termloom.operators.word_lists import WordList
from termloom.sources.scratch import materialize

# Grades start at 0. A document is relevant to a query if any assessor gave it at least this grade.
RELEVANT_GRADE = 2


def top_with_match_count(scores: DataFrame, n: int) -> DataFrame:
    """Return ``(query_id, rank, doc_id, score, n_matches)``: each query's top ``n`` hits and total match count."""
    scores = materialize(scores.select("query_id", "doc_id", "score"), "scores")
    match_counts = scores.groupBy("query_id").agg(F.count("*").alias("n_matches"))
    return top_documents(scores, n, ["query_id"]).join(match_counts, "query_id")


def with_snippets(
    hits: DataFrame,
    docs: DataFrame,
    queries: Queries,
    profile: str,
    stopwords: WordList | None = None,
) -> DataFrame:
    """Add ``line_no`` and ``snippet`` for each hit's first line with the most distinct query terms.

    Only documents in ``hits`` are split into lines, once each regardless of how many queries match them.
    """
    hits = materialize_sized(hits, "hits")
    hit_ids = hits.narrowed(hits.frame.select("doc_id").distinct())
    hit_docs = docs.join(hit_ids.hinted, "doc_id", "left_semi")
    lines = hit_docs.select(
        "doc_id", F.posexplode(F.split("text", LINE_END)).alias("line_no", "text")
    )
    lines = materialize(
        lines.withColumn("line_no", F.col("line_no").cast("long") + 1), "hit-lines"
    )

    hit_query_terms = hits.frame.join(
        materialize_sized(queries, "queries").hinted, "query_id"
    )
    line_scores = (
        tokenize(lines, profile, stopwords)
        .join(hit_query_terms.select("query_id", "doc_id", "term"), ["doc_id", "term"])
        .groupBy("query_id", "doc_id", "line_no")
        .agg(F.count_distinct("term").alias("n_words"))
    )
    best_lines = top_per_group(
        line_scores, ["query_id", "doc_id"], [F.desc("n_words"), "line_no"], 1
    )
    snippets = best_lines.join(lines, ["doc_id", "line_no"]).select(
        "query_id", "doc_id", "line_no", "text"
    )
    return hits.frame.join(
        snippets.withColumnRenamed("text", "snippet"), ["query_id", "doc_id"]
    )


def facet_matches(scores: DataFrame, facet_sizes: DataFrame, facet: str) -> DataFrame:
    """Compute ``n_matches``, ``match_share``, ``mean_score`` and ``max_score`` per query and ``facet`` value.

    ``facet_sizes`` has the columns ``(facet, n_docs)``.
    """
    stats = scores.groupBy("query_id", facet).agg(
        F.count("*").alias("n_matches"),
        F.avg("score").alias("mean_score"),
        F.max("score").alias("max_score"),
    )
    share = (F.col("n_matches") / F.col("n_docs")).alias("match_share")
    return stats.join(facet_sizes, facet).select(
        "query_id", facet, "n_matches", share, "mean_score", "max_score"
    )


def rank_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return ``(query_id, doc_id, rank_before, rank_after)`` for the documents in either ranking."""
    before = before.select("query_id", "doc_id", F.col("rank").alias("rank_before"))
    after = after.select("query_id", "doc_id", F.col("rank").alias("rank_after"))
    return before.join(after, ["query_id", "doc_id"], "full")


def compare_rankings(
    before: DataFrame, after: DataFrame, query_ids: DataFrame
) -> DataFrame:
    """Return ``(query_id, matches_before, matches_after, hits_kept)`` from two ``top_with_match_count`` results."""
    before = before.select(
        "query_id", "doc_id", F.col("n_matches").alias("matches_before")
    )
    after = after.select(
        "query_id", "doc_id", F.col("n_matches").alias("matches_after")
    )
    aggregates = {
        "matches_before": F.max("matches_before"),
        "matches_after": F.max("matches_after"),
        "hits_kept": F.count_if(
            F.col("matches_before").isNotNull() & F.col("matches_after").isNotNull()
        ),
    }
    hits = before.join(after, ["query_id", "doc_id"], "full")
    query_stats = hits.groupBy("query_id").agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return query_ids.join(query_stats, "query_id", "left").fillna(0, list(aggregates))


def get_valid_judgments(
    judgments: DataFrame, query_ids: DataFrame, doc_ids: DataFrame
) -> DataFrame:
    """Return ``(query_id, doc_id, relevant)`` for every graded pair whose query and document both exist."""
    graded = judgments.filter(F.col("grade").isNotNull()).groupBy("query_id", "doc_id")
    graded = graded.agg((F.max("grade") >= RELEVANT_GRADE).alias("relevant"))
    return skew_join(graded, query_ids, "query_id", "left_semi").join(
        doc_ids, "doc_id", "left_semi"
    )


def evaluate_rankings(
    scores: DataFrame, judgments: DataFrame, query_ids: DataFrame, k: int
) -> DataFrame:
    """Return ``(query_id, n_relevant, precision, average_precision)``, where ``precision`` is precision at ``k``.

    A relevant document that the query does not match contributes 0 to the query's average precision.
    """
    relevant = materialize(
        judgments.filter("relevant").select("query_id", "doc_id"), "relevant"
    )
    ranked = rank_documents(scores.select("query_id", "doc_id", "score"), ["query_id"])
    relevant_hits = ranked.join(relevant, ["query_id", "doc_id"]).select(
        "query_id", F.col("rank").alias("place")
    )
    precision_stats = (
        with_rank(relevant_hits, ["place"], ["query_id"])
        .groupBy("query_id")
        .agg(
            F.count_if(F.col("place") <= k).alias("n_early"),
            F.sum(F.col("rank") / F.col("place")).alias("total"),
        )
    )
    relevant_counts = relevant.groupBy("query_id").agg(F.count("*").alias("n_relevant"))
    report = query_ids.join(relevant_counts, "query_id", "left").join(
        precision_stats, "query_id", "left"
    )
    return report.fillna(0, ["n_relevant", "n_early", "total"]).select(
        "query_id",
        "n_relevant",
        (F.col("n_early") / k).alias("precision"),
        F.try_divide("total", "n_relevant").alias("average_precision"),
    )
