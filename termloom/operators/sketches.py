"""Approximate statistics from mergeable sketches whose size does not grow with the data."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from termloom.operators.overlap import matrix_cells

# 2**14 registers or hashes per sketch give a relative standard error of about 0.8%.
LOG_SKETCH_SIZE = 14

# Count-min sketch dimensions. By Markov's inequality, an estimate exceeds the true count by more
# than postings / 50,000 with a probability below (50,000 / width) ** depth, which is 0.14%.
COUNT_MIN_DEPTH = 4
COUNT_MIN_WIDTH = 1 << 18

# A frequent-items sketch with m counters has an error of at most FREQUENT_ITEMS_ERROR * n_tokens / m.
FREQUENT_ITEMS_ERROR = 3.5

# Number of salt buckets in which a group's per-task sketches are merged before the final merge.
MERGE_FAN_IN = 512


def build_vocabulary_sketches(
    tokens: DataFrame, group_sizes: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Add a HyperLogLog ``sketch`` of each ``(*by, n_docs)`` group's terms, or null if it has none."""
    partials = _group_with_salt(tokens, by).agg(
        F.hll_sketch_agg("term", LOG_SKETCH_SIZE).alias("sketch")
    )
    sketches = partials.groupBy(*by).agg(F.hll_union_agg("sketch").alias("sketch"))
    return group_sizes.join(sketches, list(by), "left")


def estimate_vocabularies(
    sketches: DataFrame, scopes: Mapping[str, Column]
) -> DataFrame:
    """Return ``(scope, label, n_docs, n_terms)``, merging the sketches by each scope's label expression."""
    labels = [
        F.struct(F.lit(scope).alias("scope"), label.alias("label"))
        for scope, label in scopes.items()
    ]
    n_terms = F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("sketch")), F.lit(0))
    return (
        sketches.select(F.inline(F.array(*labels)), "n_docs", "sketch")
        .groupBy("scope", "label")
        .agg(F.sum("n_docs").alias("n_docs"), n_terms.alias("n_terms"))
    )


def build_overlap_sketches(tokens: DataFrame, collections: DataFrame) -> DataFrame:
    """Return ``(collection, sketch)`` with a theta sketch of each collection's terms, which supports intersection."""
    # Union in the collection names so that collections without terms get an empty sketch.
    terms = tokens.select("collection", "term").unionByName(
        collections.select("collection"), allowMissingColumns=True
    )
    partials = _group_with_salt(terms, ["collection"]).agg(
        F.theta_sketch_agg("term", LOG_SKETCH_SIZE).alias("sketch")
    )
    return partials.groupBy("collection").agg(
        F.theta_union_agg("sketch", LOG_SKETCH_SIZE).alias("sketch")
    )


def estimate_overlaps(sketches: DataFrame) -> DataFrame:
    """Return ``(left_collection, right_collection, n_both, n_either)`` from ``build_overlap_sketches`` output."""
    pairs = matrix_cells(sketches)
    for side in ("left", "right"):
        pairs = pairs.join(
            sketches.toDF(f"{side}_collection", side), f"{side}_collection"
        )
    n_either = F.theta_sketch_estimate(
        F.theta_union("left", "right", LOG_SKETCH_SIZE + 1)
    )
    n_both = F.least(
        F.theta_sketch_estimate(F.theta_intersection("left", "right")), n_either
    )
    return pairs.select(
        "left_collection",
        "right_collection",
        n_both.alias("n_both"),
        n_either.alias("n_either"),
    )


def find_frequent_terms(
    tokens: DataFrame, by: Sequence[str], min_share: float
) -> DataFrame:
    """Return ``(*by, term, occurrences, n_tokens)`` for the terms with at least ``min_share`` of a group's tokens.

    Memory per group depends only on ``min_share``. The count error is at most a fifth of that share,
    so there are no false negatives, and no term below three fifths of ``min_share`` is reported.
    """
    max_error = min_share / 5
    threshold = min_share * 4 / 5
    n_counters = math.ceil(FREQUENT_ITEMS_ERROR / max_error)
    n_reported = math.ceil(1 / (threshold - max_error))
    sketch = F.expr(f"approx_top_k_accumulate(term, {n_counters})")
    top_terms = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {n_counters}), {n_reported})"
    )
    partials = _group_with_salt(tokens, by).agg(
        sketch.alias("sketch"), F.count("*").alias("n_tokens")
    )
    summaries = partials.groupBy(*by).agg(
        top_terms.alias("leaders"), F.sum("n_tokens").alias("n_tokens")
    )
    terms = summaries.select(
        *by, F.inline("leaders").alias("term", "occurrences"), "n_tokens"
    )
    return terms.filter(F.col("occurrences") >= F.col("n_tokens") * threshold)


def build_frequency_sketch(postings: DataFrame, n_docs: int) -> DataFrame:
    """Build a count-min sketch of document frequencies, with one ``(cell, total, n_docs)`` row per non-zero counter."""
    counters = (
        postings.select(_count_min_cells("term"))
        .groupBy("cell")
        .agg(F.count("*").alias("total"))
    )
    return counters.withColumn("n_docs", F.lit(n_docs).cast("long"))


def estimate_frequencies(sketch: DataFrame, words: DataFrame) -> DataFrame:
    """Return ``(word, df, n_postings)`` for distinct words. ``df`` never underestimates the true frequency."""
    # Each hash function counts every posting once, so the first one's counters sum to the total.
    n_postings = (
        sketch.filter(F.col("cell") < COUNT_MIN_WIDTH)
        .agg(F.coalesce(F.sum("total"), F.lit(0)))
        .scalar()
    )
    # Safe to broadcast: at most depth * width rows of two numbers, regardless of corpus size.
    counters = F.broadcast(
        sketch.select("cell", F.least("total", "n_docs").alias("bound"))
    )
    word_counters = words.select("word", _count_min_cells("word")).join(
        counters, "cell", "left"
    )
    estimates = word_counters.groupBy("word").agg(
        F.min(F.coalesce("bound", F.lit(0))).alias("df")
    )
    return estimates.withColumn("n_postings", n_postings)


def score_quantiles(
    scores: DataFrame, quantiles: Mapping[str, float], accuracy: int = 2_000
) -> DataFrame:
    """Return ``(query_id, n_matches, *quantiles, max_score)``, with a rank error of at most ``1 / accuracy``."""
    estimates = F.percentile_approx("score", list(quantiles.values()), accuracy)
    return scores.groupBy("query_id").agg(
        F.count("*").alias("n_matches"),
        *(estimates[i].alias(name) for i, name in enumerate(quantiles)),
        F.max("score").alias("max_score"),
    )


def _group_with_salt(rows: DataFrame, by: Sequence[str]) -> GroupedData:
    """Group with a salt so that no single task has to merge a sketch from every input partition."""
    return rows.withColumn("_part", F.spark_partition_id() % MERGE_FAN_IN).groupBy(
        *by, "_part"
    )


def _count_min_cells(word_col: str) -> Column:
    """Explode a word into the counters it hashes to, with one ``cell`` row per hash function."""
    cells = [
        F.pmod(F.xxhash64(F.lit(hash_index), word_col), F.lit(COUNT_MIN_WIDTH))
        + hash_index * COUNT_MIN_WIDTH
        for hash_index in range(COUNT_MIN_DEPTH)
    ]
    return F.explode(F.array(*cells)).alias("cell")
