"""Exact match counts from a bitmap index.

Counting a query's matches requires the union of its terms' posting lists. With bitmaps, even a
term that occurs in every document needs only one row per block of documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.functions.text import hash_words
from termloom.operators.joins import (
    SizedFrame,
    SkewedRows,
    materialize_sized,
    skew_join,
)
from termloom.operators.matrix import Axis
from termloom.operators.scoring import Queries
from termloom.sources.scratch import materialize

# The 64-bit columns that store the bitmap for one block of documents.
BIT_COLUMNS = tuple(f"bits{i}" for i in range(16))
# A term is frequent if it averages at least this many documents per block, over the blocks that contain it.
FREQUENT_PER_BLOCK = 8


def posting_bitmaps(postings: DataFrame) -> DataFrame:
    """Return ``(term, block, *BIT_COLUMNS)``, with a bit set for each document in the block that contains the term."""
    postings = postings.select("doc_id", "term")
    encoded = Axis.of(postings, "doc_id").encode(postings, "doc_id", "id")
    n_lanes = len(BIT_COLUMNS)
    bit_positions = encoded.selectExpr(
        "term",
        f"id div {64 * n_lanes} AS block",
        f"id div 64 % {n_lanes} AS lane",
        "shiftleft(1L, int(id % 64)) AS bit",
    )
    lane_aggs = [
        F.expr(f"bit_or(if(lane = {lane}, bit, 0L)) AS {name}")
        for lane, name in enumerate(BIT_COLUMNS)
    ]
    return bit_positions.groupBy("term", "block").agg(*lane_aggs)


def count_matches(bitmaps: DataFrame, queries: Queries) -> DataFrame:
    """Count the documents that contain any term of each query, as ``(query_id, n_matches)``.

    Queries with no matches are omitted. Queries differ mostly in their rare terms, so each distinct set
    of frequent terms is counted once. Each query then adds the documents that contain one of its rare
    terms but none of its frequent terms.
    """
    queries = materialize_sized(queries, "queries")
    query_bitmaps = materialize_sized(
        skew_join(bitmaps, queries, "term", "left_semi"), "asked-bitmaps"
    )
    term_flags = query_bitmaps.frame.groupBy("term").agg(
        (F.avg(_sum_bit_counts("{}")) >= FREQUENT_PER_BLOCK).alias("frequent")
    )
    query_terms = materialize(
        SkewedRows(queries.frame, "term").look_up(query_bitmaps.narrowed(term_flags)),
        "query-words",
    )
    frequent, rare = (
        queries.narrowed(query_terms.filter(cond).drop("frequent"))
        for cond in ("frequent", "NOT frequent")
    )
    counts = _count_frequent_term_matches(query_bitmaps, frequent).union(
        _count_rare_term_matches(query_bitmaps, frequent, rare)
    )
    return counts.groupBy("query_id").agg(F.sum("n_matches").alias("n_matches"))


def _count_frequent_term_matches(
    bitmaps: SizedFrame, query_terms: SizedFrame
) -> DataFrame:
    """Return ``(query_id, n_matches)``, computing the count once per distinct set of terms."""
    term_sets = query_terms.frame.groupBy("query_id").agg(
        F.sort_array(F.collect_list("term")).alias("terms")
    )
    term_sets = term_sets.withColumn("set_id", hash_words("terms"))
    members = term_sets.select("set_id", F.explode("terms").alias("term")).distinct()
    blocks = (
        skew_join(bitmaps.frame, members, "term")
        .groupBy("set_id", "block")
        .agg(_sum_bit_counts("bit_or({})").alias("n"))
    )
    counts = blocks.groupBy("set_id").agg(F.sum("n").alias("n_matches"))
    return (
        SkewedRows(term_sets, "set_id").look_up(counts).select("query_id", "n_matches")
    )


def _count_rare_term_matches(
    bitmaps: SizedFrame, frequent: SizedFrame, rare: SizedFrame
) -> DataFrame:
    """Count the documents matched only by rare terms, as one ``(query_id, n_matches)`` row per query and block.

    Frequent terms are looked up only in blocks that contain one of the query's rare terms.
    """
    union_aggs = [F.bit_or(name).alias(f"rare_{name}") for name in BIT_COLUMNS]
    blocks = materialize(
        skew_join(bitmaps.frame, rare, "term")
        .groupBy("query_id", "block")
        .agg(*union_aggs),
        "rare-bits",
    )
    joined = SkewedRows(
        skew_join(blocks, frequent, "query_id", "left"), ["term", "block"]
    ).look_up(bitmaps, "left")
    rare_only_count = _sum_bit_counts("bit_or(rare_{0}) & ~coalesce(bit_or({0}), 0L)")
    return (
        joined.groupBy("query_id", "block")
        .agg(rare_only_count.alias("n_matches"))
        .drop("block")
    )


def _sum_bit_counts(template: str) -> Column:
    """Sum ``bit_count`` of a SQL expression over ``BIT_COLUMNS``, substituting each column name for ``{}``."""
    return F.expr(
        " + ".join(f"bit_count({template.format(name)})" for name in BIT_COLUMNS)
    )
