"""Query expansion using terms from the documents that a query already matches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.functions.scores import ranking_order
from termloom.operators.joins import SizedFrame, materialize_sized, skew_join
from termloom.operators.ranking import top_documents, top_per_group
from termloom.operators.scoring import Queries, relevance_by_query
from termloom.session import get_shuffle_parallelism

# Target number of (query term, matching document) pairs that each task aggregates and sorts.
MATCHES_PER_TASK = 1_000_000


def related_terms(index: DataFrame, queries: Queries, n: int) -> DataFrame:
    """Return the top ``n`` expansion terms per query as ``(rank, query_id, term, affinity, n_docs)``.

    Affinity is the sum, over all matching documents, of the document's score times the term's weight in it.
    """
    queries = materialize_sized(queries, "queries")
    matches = relevance_by_query(index, queries).drop("n_matched")
    candidates = (
        skew_join(index, matches, "doc_id")
        .groupBy("query_id", "term")
        .agg(
            F.sum(F.col("score") * F.col("weight")).alias("affinity"),
            F.count("*").alias("n_docs"),
        )
    )
    return _top_new_terms(candidates, queries, n)


def search_with_feedback(
    index: DataFrame,
    queries: Queries,
    n: int,
    n_expansions: int = 3,
    n_feedback_docs: int = 5,
    n_new_terms: int = 2,
) -> DataFrame:
    """Search with pseudo-relevance feedback and return ``(query_id, rank, doc_id, score, added_terms)``.

    Each iteration runs the search, then adds the new terms with the highest total weight in the top documents.
    The index is scanned repeatedly, so it should be materialized.
    """
    query_terms = materialize_sized(queries, "queries").frame.select(
        "query_id", "term", F.lit(0).alias("added_as")
    )
    query_terms = materialize_sized(query_terms, "query-terms")
    for iteration in range(n_expansions):
        feedback_docs = _retrieve_top_documents(index, query_terms, n_feedback_docs)
        grouped_terms = skew_join(
            index, feedback_docs.select("query_id", "doc_id"), "doc_id"
        ).groupBy("query_id", "term")
        new_terms = _top_new_terms(
            grouped_terms.agg(F.sum("weight").alias("affinity")),
            query_terms,
            n_new_terms,
        )
        new_terms = new_terms.select(
            "query_id",
            "term",
            (F.col("rank") + iteration * n_new_terms).alias("added_as"),
        )
        query_terms = materialize_sized(
            query_terms.frame.unionByName(new_terms), "query-terms"
        )

    ordered_terms = F.sort_array(
        F.collect_list(F.when(F.col("added_as") > 0, F.struct("added_as", "term")))
    )["term"]
    added_terms = query_terms.frame.groupBy("query_id").agg(
        ordered_terms.alias("added_terms")
    )
    return _retrieve_top_documents(index, query_terms, n).join(added_terms, "query_id")


def _retrieve_top_documents(index: DataFrame, queries: SizedFrame, n: int) -> DataFrame:
    return top_documents(_score_partitioned_by_doc(index, queries), n, ["query_id"])


def _score_partitioned_by_doc(index: DataFrame, queries: SizedFrame) -> DataFrame:
    """Return ``(query_id, doc_id, score)``, scaling partitions to the match count if the queries can be broadcast.

    In that case, the matching postings are repartitioned by ``doc_id`` before the join with the queries.
    Each task then computes complete scores and can apply a local top-N before they are shuffled.
    """
    if not queries.fits:
        return relevance_by_query(index, queries).drop("n_matched")
    query_counts = queries.narrowed(
        queries.frame.groupBy("term").agg(F.count("*").alias("n_queries"))
    )
    postings = skew_join(index.select("doc_id", "term", "weight"), query_counts, "term")
    n_matches = postings.agg(F.sum("n_queries")).first()[0] or 0
    n_partitions = max(
        get_shuffle_parallelism(index.sparkSession),
        math.ceil(n_matches / MATCHES_PER_TASK),
    )
    repartitioned = postings.drop("n_queries").repartition(n_partitions, "doc_id")
    return relevance_by_query(repartitioned, queries).drop("n_matched")


def _top_new_terms(candidates: DataFrame, queries: SizedFrame, n: int) -> DataFrame:
    new_terms = candidates.join(queries.hinted, ["query_id", "term"], "left_anti")
    return top_per_group(new_terms, ["query_id"], ranking_order("affinity", "term"), n)
