"""Compact views of an index: top keywords, serving lists and a pruned index."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.functions.arrays import collect_in_order
from termloom.functions.scores import ranking_order
from termloom.operators.ranking import top_per_group

# A power of two, so that sums of quantized weights are exact.
WEIGHT_LEVELS = 1_024


def top_terms(index: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` terms by weight for each document as ``(rank, doc_id, term, weight)``."""
    return top_per_group(
        index.select("doc_id", "term", "weight"),
        ["doc_id"],
        ranking_order("weight", "term"),
        n,
    )


def serving_lists(index: DataFrame, n: int) -> DataFrame:
    """Return ``(term, df, max_weight, doc_ids)``, listing each term's top ``n`` documents by weight in rank order."""
    top_postings = top_per_group(
        index.select("term", "doc_id", "weight"), ["term"], ranking_order("weight"), n
    )
    # Near-ties in weight are broken by id, so the maximum weight may not be among the top postings.
    term_stats = index.groupBy("term").agg(
        F.count("*").alias("df"), F.max("weight").alias("max_weight")
    )
    return term_stats.join(
        top_postings.groupBy("term").agg(
            collect_in_order("doc_id", "rank").alias("doc_ids")
        ),
        "term",
    )


def prune_index(index: DataFrame, tolerance: float) -> DataFrame:
    """Prune an index so that scores drop by less than ``tolerance`` per matched term and never increase.

    Postings with a weight below ``tolerance`` are dropped. The remaining weights are quantized by
    rounding down, so Parquet can dictionary-encode them instead of storing eight bytes each.
    """
    if tolerance < 1 / WEIGHT_LEVELS:
        raise ValueError(f"the tolerance must be at least {1 / WEIGHT_LEVELS}")
    quantized_weight = F.floor(F.col("weight") * WEIGHT_LEVELS) / WEIGHT_LEVELS
    return index.filter(F.col("weight") >= tolerance).select(
        "doc_id", "term", quantized_weight.alias("weight")
    )
