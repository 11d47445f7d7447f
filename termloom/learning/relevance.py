"""Calibrate match scores to relevance probabilities using logistic regression on relevance judgments."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.learning.convergence import passes
from termloom.sources.scratch import materialize

FEATURES = ("score", "n_matched")


def with_relevance_probability(matches: DataFrame, judgments: DataFrame) -> DataFrame:
    """Add ``probability`` to every ``(query_id, doc_id, score, n_matched)`` row, including unjudged ones.

    Each row from ``get_valid_judgments`` is a training example. Its features are 0 if the query does not match.
    """
    matches = materialize(matches, "matches")
    examples = judgments.join(matches, ["query_id", "doc_id"], "left").fillna(
        0, list(FEATURES)
    )
    coefficients = fit_logistic(
        materialize(examples.select(*FEATURES, "relevant"), "examples"),
        FEATURES,
        "relevant",
    )
    return matches.withColumn(
        "probability", 1 / (1 + F.exp(-_logit(coefficients, FEATURES)))
    )


def fit_logistic(
    examples: DataFrame,
    features: Sequence[str],
    label_col: str,
    tolerance: float = 1e-6,
    max_passes: int = 100,
) -> np.ndarray:
    """Fit an L2-regularized logistic regression and return the intercept followed by the feature weights.

    The objective is the summed log loss plus half the squared L2 norm of the coefficients. The intercept
    is also regularized, which keeps the fit finite for single-class or empty input. Each pass aggregates
    the loss, gradient and Hessian and takes a Newton step, or halves the previous step if the loss increased.
    """
    coefficients = np.zeros(len(features) + 1)
    best_loss = np.inf
    step = np.zeros_like(coefficients)
    for _ in passes(max_passes, "the logistic fit"):
        candidate = coefficients + step
        loss, gradient, hessian = _regularized_loss(
            examples, candidate, features, label_col
        )
        if loss > best_loss * (1 + 1e-10):
            step /= 2
            continue
        coefficients, best_loss = candidate, loss
        step = -np.linalg.solve(hessian, gradient)
        if np.abs(step).max() < tolerance:
            return coefficients + step


def _regularized_loss(
    examples: DataFrame,
    coefficients: np.ndarray,
    features: Sequence[str],
    label_col: str,
) -> tuple[float, np.ndarray, np.ndarray]:
    inputs = ["1", *features]
    predictions = examples.withColumn(
        "margin", _logit(coefficients, features)
    ).selectExpr("*", f"double({label_col}) AS y", "1 / (1 + exp(-margin)) AS p")
    exprs = [
        "greatest(margin, 0) + log1p(exp(-abs(margin))) - y * margin",
        *(f"(p - y) * {x_i}" for x_i in inputs),
        *(f"p * (1 - p) * {x_i} * {x_j}" for x_i in inputs for x_j in inputs),
    ]
    sums = np.array(
        predictions.selectExpr(*(f"coalesce(sum({expr}), 0)" for expr in exprs)).first()
    )
    dim = len(inputs)
    loss = sums[0]
    gradient = sums[1 : dim + 1]
    hessian = sums[dim + 1 :].reshape(dim, dim)
    return (
        loss + coefficients @ coefficients / 2,
        gradient + coefficients,
        hessian + np.eye(dim),
    )


def _logit(coefficients: np.ndarray, features: Sequence[str]) -> Column:
    intercept, *weights = coefficients.tolist()
    return sum(
        (weight * F.col(name) for weight, name in zip(weights, features)),
        F.lit(intercept),
    )
