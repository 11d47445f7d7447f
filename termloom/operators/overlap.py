"""Term overlap between texts. A term's common count is the minimum of its counts in the two texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.functions.scores import safe_divide
from termloom.operators.joins import materialize_sized, skew_join
from termloom.operators.ranking import with_rank
from termloom.operators.tokens import tokenize, word_count
from termloom.operators.word_lists import WordList
from termloom.sources.scratch import materialize, materialize_with_metrics


def common_terms(left_counts: DataFrame, right_counts: DataFrame) -> DataFrame:
    """Return ``(term, common_count)`` for the terms present in both ``(term, occurrences)`` tables."""
    joined = left_counts.join(
        right_counts.withColumnRenamed("occurrences", "other"), "term"
    )
    return joined.select("term", F.least("occurrences", "other").alias("common_count"))


def count_terms_by_side(tokens: DataFrame) -> DataFrame:
    """Compute ``(term, left_count, right_count)`` from ``(is_left, term)`` tokens in a single aggregation."""
    is_left = F.col("is_left")
    count_aggs = [
        F.count_if(is_left).alias("left_count"),
        F.count_if(~is_left).alias("right_count"),
    ]
    return tokens.groupBy("term").agg(*count_aggs)


def shared_terms(counts_by_side: DataFrame) -> DataFrame:
    """Filter per-side counts to the terms present on both sides and add ``common_count``."""
    return counts_by_side.withColumn(
        "common_count", F.least("left_count", "right_count")
    ).filter("common_count > 0")


def surplus_terms(counts_by_side: DataFrame) -> DataFrame:
    """Return ``(term, is_left, surplus, exclusive)``: the counts remaining after subtracting the common count."""
    left = F.col("left_count")
    right = F.col("right_count")
    return counts_by_side.filter(left != right).select(
        "term",
        (left > right).alias("is_left"),
        F.abs(left - right).alias("surplus"),
        (F.least(left, right) == 0).alias("exclusive"),
    )


def keyness(counts_by_side: DataFrame) -> DataFrame:
    """Add ``keyness``, which measures how significantly a term's relative frequency differs between the sides.

    Keyness is the log-likelihood statistic (Rayson and Garside, 2000), positive when the term is relatively
    more frequent on the left. Unlike the surplus, it accounts for inputs of different sizes. An absolute
    value above 3.84 is significant at the 5% level.
    """
    counts, totals = materialize_with_metrics(
        counts_by_side,
        "side-by-side",
        left_count=F.sum("left_count"),
        right_count=F.sum("right_count"),
    )
    n_tokens = sum(total or 0 for total in totals.values())

    def log_likelihood_term(count_col: str) -> Column:
        expected = (F.col("left_count") + F.col("right_count")) * F.try_divide(
            F.lit(totals[count_col]), F.lit(n_tokens)
        )
        return F.when(
            F.col(count_col) > 0, F.col(count_col) * F.log(F.col(count_col) / expected)
        ).otherwise(0.0)

    left = log_likelihood_term("left_count")
    right = log_likelihood_term("right_count")
    return counts.withColumn("keyness", 2 * (left + right) * F.signum(left - right))


def common_word_totals(common_counts: DataFrame) -> DataFrame:
    """Return one ``(n_terms, n_occurrences)`` row with the number of common terms and their total common count."""
    occurrences = F.coalesce(F.sum("common_count"), F.lit(0))
    return common_counts.agg(
        F.count("*").alias("n_terms"), occurrences.alias("n_occurrences")
    )


def coverage_by_base(
    doc_ids: DataFrame, counts: DataFrame, base_counts: DataFrame
) -> DataFrame:
    """Compare each text with the whole base corpus and return ``(doc_id, n_tokens, n_terms, n_occurrences, coverage)``.

    ``doc_ids`` lists the texts and ``counts`` contains their ``(doc_id, term, occurrences)``.
    """
    joined = skew_join(
        counts, base_counts.withColumnRenamed("occurrences", "in_base"), "term", "left"
    )
    totals = joined.groupBy("doc_id").agg(
        F.sum("occurrences").alias("n_tokens"),
        F.count("in_base").alias("n_terms"),
        F.sum(F.least("occurrences", F.coalesce("in_base", F.lit(0)))).alias(
            "n_occurrences"
        ),
    )
    totals = doc_ids.join(totals, "doc_id", "left").fillna(
        0, ["n_tokens", "n_terms", "n_occurrences"]
    )
    return totals.withColumn("coverage", F.try_divide("n_occurrences", "n_tokens"))


def terms_across_inputs(counts: DataFrame, n_inputs: int) -> DataFrame:
    """Return ``(term, n_inputs, common_count, total_count, in_all)`` for terms that occur in at least two inputs.

    ``counts`` has one ``occurrences`` row per input and term.
    """
    term_stats = counts.groupBy("term").agg(
        F.count("*").alias("n_inputs"),
        F.min("occurrences").alias("common_count"),
        F.sum("occurrences").alias("total_count"),
    )
    return term_stats.filter("n_inputs >= 2").withColumn(
        "in_all", F.col("n_inputs") == n_inputs
    )


def matrix_cells(collections: DataFrame) -> DataFrame:
    """Return every unordered pair of collections as ``(left_collection, right_collection)``, the overlap matrix keys."""
    ranked = with_rank(collections.select("collection"), ["collection"])
    left = ranked.select("rank", F.col("collection").alias("left_collection"))
    earlier_ranks = F.explode(F.sequence(F.lit(1), F.col("rank") - 1)).alias("rank")
    right = ranked.filter("rank > 1").select(
        earlier_ranks, F.col("collection").alias("right_collection")
    )
    return left.join(right, "rank").drop("rank")


def overlap_matrix(collections: DataFrame, counts: DataFrame) -> DataFrame:
    """Return ``matrix_cells`` with ``n_terms``, ``n_occurrences`` and ``top_term``, the term with the highest common count.

    ``counts`` contains ``(collection, term, occurrences)``. Because it is pre-aggregated, each term matches
    at most one row per collection in the self-join, regardless of how many documents contain it.
    """
    counts = materialize(counts, "collection-counts")
    left = counts.withColumnsRenamed(
        {"collection": "left_collection", "occurrences": "left_count"}
    )
    right = counts.withColumnsRenamed(
        {"collection": "right_collection", "occurrences": "right_count"}
    )
    common_counts = shared_terms(
        left.join(right, "term").filter("left_collection < right_collection")
    )
    pair_cols = ["left_collection", "right_collection"]
    totals = common_counts.groupBy(*pair_cols).agg(
        F.count("*").alias("n_terms"),
        F.sum("common_count").alias("n_occurrences"),
        F.min(F.struct(-F.col("common_count"), "term"))["term"].alias("top_term"),
    )
    return (
        matrix_cells(collections)
        .join(totals, pair_cols, "left")
        .fillna(0, ["n_terms", "n_occurrences"])
    )


class PairComparison:
    """Compares the requested ``(pair_id, left_id, right_id)`` pairs of texts, which are provided as lines.

    Term counts are computed once per text, and duplicate or reversed pairs are compared only once.
    Each comparison looks up the terms of the smaller vocabulary in the larger one, so a very large
    text is not replicated for every pair that references it.
    """

    _SIDES = ("smaller_id", "larger_id")

    def __init__(
        self, pairs: DataFrame, lines: DataFrame, stopwords: WordList | None = None
    ):
        referenced_ids = pairs.select(
            F.explode(F.array("left_id", "right_id")).alias("doc_id")
        ).distinct()
        referenced_ids = materialize_sized(referenced_ids, "named-texts")
        lines = lines.select("doc_id", "text")
        if referenced_ids.fits:
            lines = lines.join(referenced_ids.hinted, "doc_id", "left_semi")
        self._counts = materialize(
            word_count(tokenize(lines, "strip", stopwords), ["doc_id"]), "text-counts"
        )
        self._pairs = materialize_sized(self._orient(pairs, lines), "pairs")

    def common_terms(self) -> DataFrame:
        """Return ``(pair_id, term, common_count)``. Pairs with a missing text are omitted."""
        pair_ids = self._pairs.narrowed(
            self._pairs.frame.filter("found").select("pair_id", *self._SIDES)
        )
        return skew_join(self._compare(), pair_ids, self._SIDES).select(
            "pair_id", "term", "common_count"
        )

    def summary(self) -> DataFrame:
        """Return ``(pair_id, status, n_terms, n_occurrences, overlap)``, where overlap is weighted Jaccard similarity."""
        totals = (
            self._compare()
            .groupBy(*self._SIDES)
            .agg(
                F.count("*").alias("n_terms"),
                F.sum("common_count").alias("n_occurrences"),
            )
        )
        pairs = skew_join(self._pairs.frame, totals, self._SIDES, "left").fillna(
            0, ["n_terms", "n_occurrences"]
        )
        found = F.col("found")
        n_shared = F.col("n_occurrences")
        return pairs.select(
            "pair_id",
            F.when(found, "ok").otherwise("missing_input").alias("status"),
            F.when(found, F.col("n_terms")).alias("n_terms"),
            F.when(found, n_shared).alias("n_occurrences"),
            F.when(found, safe_divide(n_shared, F.col("n_tokens") - n_shared)).alias(
                "overlap"
            ),
        )

    def _orient(self, pairs: DataFrame, lines: DataFrame) -> DataFrame:
        """Return ``(pair_id, found, smaller_id, larger_id, n_tokens)``, where ``n_tokens`` is the total of both texts."""
        # Union in the document ids to include texts that have lines but no terms.
        counts = self._counts.unionByName(
            lines.select("doc_id"), allowMissingColumns=True
        )
        size = F.struct(
            F.count("term").alias("n_terms"),
            F.coalesce(F.sum("occurrences"), F.lit(0)).alias("n_tokens"),
        )
        sizes = materialize_sized(
            counts.groupBy("doc_id").agg(size.alias("size")), "text-sizes"
        )
        for side in ("left", "right"):
            side_sizes = sizes.narrowed(sizes.frame.toDF(f"{side}_id", f"{side}_size"))
            pairs = skew_join(pairs, side_sizes, f"{side}_id", "left")

        left_is_smaller = F.struct("left_size", "left_id") <= F.struct(
            "right_size", "right_id"
        )
        return pairs.select(
            "pair_id",
            (F.col("left_size").isNotNull() & F.col("right_size").isNotNull()).alias(
                "found"
            ),
            F.when(left_is_smaller, F.col("left_id"))
            .otherwise(F.col("right_id"))
            .alias("smaller_id"),
            F.when(left_is_smaller, F.col("right_id"))
            .otherwise(F.col("left_id"))
            .alias("larger_id"),
            (F.col("left_size.n_tokens") + F.col("right_size.n_tokens")).alias(
                "n_tokens"
            ),
        )

    def _compare(self) -> DataFrame:
        distinct_pairs = self._pairs.narrowed(
            self._pairs.frame.filter("found").select(*self._SIDES).distinct()
        )
        smaller = self._counts.toDF("smaller_id", "term", "left_count")
        larger = self._counts.toDF("larger_id", "term", "right_count")
        return shared_terms(
            skew_join(smaller, distinct_pairs, "smaller_id").join(
                larger, ["larger_id", "term"]
            )
        )
