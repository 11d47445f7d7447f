"""Exact token statistics from a histogram of encoded lengths.

The corpus is encoded once and aggregated to one row per distinct length, giving at most
``sqrt(2 T) + 1`` rows for a corpus of ``T`` tokens. Totals, quantiles and the effect of context
limits are then computed from suffix sums over the lengths, without rescanning the documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termloom.llm.encoding import count_tokens
from termloom.llm.piece_model import PieceModel
from termloom.operators.joins import materialize_sized
from termloom.sources.scratch import materialize

# Suffix sums are computed in two levels: within bands of this many lengths, and over the band totals.
BAND_WIDTH = 256


def length_histogram(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Return a histogram of the encoded lengths of ``text``, with the columns added by ``with_suffix_sums``.

    Texts are neither truncated nor deduplicated. A null or empty text has length 0, empty input
    gives empty output, and other columns are ignored.
    """
    lengths = count_tokens(docs.select("text"), model)
    return with_suffix_sums(
        lengths.groupBy("n_tokens").agg(F.count("*").alias("n_docs"))
    )


def with_suffix_sums(counts: DataFrame) -> DataFrame:
    """Add cumulative statistics to ``(n_tokens, n_docs)`` rows, one per distinct length.

    - ``docs_at_least``, ``tokens_at_least``: document and token counts for documents of this length or more;
    - ``total_docs``, ``total_tokens``: the same counts for the whole corpus;
    - ``quantile``: the fraction of documents of this length or less;
    - ``truncated_tokens``: the tokens left if every document is truncated to this length.
    """
    banded = materialize(counts, "length-counts").withColumn(
        "band", F.expr(f"n_tokens div {BAND_WIDTH}")
    )
    metrics = {"docs": F.col("n_docs"), "tokens": F.col("n_docs") * F.col("n_tokens")}

    bands = banded.groupBy("band").agg(
        *(F.sum(metric).alias(name) for name, metric in metrics.items())
    )
    desc_window = Window.orderBy(F.desc("band"))
    full_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    above_cols = [
        (F.sum(name).over(desc_window) - F.col(name)).alias(f"{name}_above")
        for name in metrics
    ]
    total_cols = [
        F.sum(name).over(full_window).alias(f"total_{name}") for name in metrics
    ]
    bands = materialize_sized(
        bands.select("band", *above_cols, *total_cols), "length-bands"
    )

    band_window = Window.partitionBy("band").orderBy(F.desc("n_tokens"))
    at_least_cols = [
        (F.col(f"{name}_above") + F.sum(metric).over(band_window)).alias(
            f"{name}_at_least"
        )
        for name, metric in metrics.items()
    ]
    suffix_sums = banded.join(bands.hinted, "band").select(
        "n_tokens", "n_docs", *at_least_cols, "total_docs", "total_tokens"
    )
    quantile = (_count_shorter_docs() + F.col("n_docs")) / F.col("total_docs")
    return suffix_sums.withColumns(
        {
            "quantile": quantile,
            "truncated_tokens": _tokens_after_truncation(F.col("n_tokens")),
        }
    )


def corpus_totals(histogram: DataFrame) -> DataFrame:
    """Return one row of ``(total_docs, total_tokens, longest)``, all 0 for an empty corpus."""
    source_cols = {
        "total_docs": "total_docs",
        "total_tokens": "total_tokens",
        "longest": "n_tokens",
    }
    return histogram.agg(
        *(
            F.coalesce(F.max(column), F.lit(0)).alias(name)
            for name, column in source_cols.items()
        )
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return ``(share, n_tokens)``: the smallest length whose cumulative document share reaches each probability."""
    if not all(0 <= probability <= 1 for probability in probabilities):
        raise ValueError("shares must be from 0 to 1")
    exploded = histogram.withColumn(
        "share", F.explode(F.lit(list(probabilities)).cast("array<double>"))
    )
    already_reached = (_count_shorter_docs() > 0) & (
        _count_shorter_docs() / F.col("total_docs") >= F.col("share")
    )
    return exploded.filter(
        (F.col("quantile") >= F.col("share")) & ~already_reached
    ).select("share", "n_tokens")


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return ``(context_limit, truncated_tokens, cut_docs)``: tokens left and documents truncated per distinct limit."""
    if any(limit < 0 for limit in limits):
        raise ValueError("a context limit cannot be negative")
    limit = F.col("context_limit")
    exploded = histogram.withColumn(
        "context_limit", F.explode(F.lit(list(limits)).cast("array<bigint>"))
    )
    length_over_limit = F.when(F.col("n_tokens") > limit, F.col("n_tokens"))
    return exploded.groupBy(limit).agg(
        F.coalesce(
            F.min_by(
                _tokens_after_truncation(F.least(limit, "n_tokens")), length_over_limit
            ),
            F.max("total_tokens"),
        ).alias("truncated_tokens"),
        F.coalesce(F.min_by("docs_at_least", length_over_limit), F.lit(0)).alias(
            "cut_docs"
        ),
    )


def _count_shorter_docs() -> Column:
    return F.col("total_docs") - F.col("docs_at_least")


def _tokens_after_truncation(limit: Column) -> Column:
    """Return the tokens left at ``limit``, which must lie between the row's length and the next smaller length."""
    return (
        F.col("total_tokens")
        - F.col("tokens_at_least")
        + limit * F.col("docs_at_least")
    )
