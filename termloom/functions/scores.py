"""Expressions for TF-IDF weights and for comparing scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scores are compared at six decimal places so that floating-point summation order cannot change a ranking.
SCORE_SCALE = 1_000_000


def inverse_document_frequency(n_docs: Column, doc_freq: Column) -> Column:
    """Return the unsmoothed IDF, which is 0 for a term that appears in every document."""
    return F.log(n_docs / doc_freq)


def sublinear_tf(tf: Column) -> Column:
    """Apply sublinear scaling to a term frequency: ``1 + ln tf``."""
    return 1 + F.log(tf)


def safe_divide(dividend: Column, divisor: Column) -> Column:
    """Divide two columns, returning 0 if the divisor is 0 or either operand is null."""
    return F.coalesce(F.try_divide(dividend, divisor), F.lit(0.0))


def quantize_score(score_col: str) -> Column:
    """Scale a score by ``SCORE_SCALE`` and round it to the nearest integer."""
    return F.floor(F.col(score_col) * SCORE_SCALE + 0.5)


def ranking_order(
    score_col: str = "score", tie_break_col: str = "doc_id"
) -> list[Column]:
    """Return the sort order used by all rankings: quantized score descending, then tie-breaker ascending."""
    return [quantize_score(score_col).desc(), F.col(tie_break_col).asc()]
