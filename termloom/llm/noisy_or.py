"""Multiple-instance logistic regression with a noisy-or (Viola, Platt and Zhang, 2005).

Only bags are labeled. An instance is positive with probability ``sigmoid(bias + sum of its feature
weights)``, and a bag is positive if any of its instances is. Weights are non-negative and
L1-regularized, so a feature gets a nonzero weight only if it explains bags that no other feature does.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# A weak Gaussian prior keeps the bias finite when the bags are separable or all belong to one class.
BIAS_PRIOR_MEAN, BIAS_PRIOR_VARIANCE = -6.0, 4.0

# Early stopping: stop when the relative loss improvement over PATIENCE steps falls below TOLERANCE.
PATIENCE, TOLERANCE = 25, 1e-3
# Rprop (Riedmiller and Braun, 1993): a parameter's step size grows while its gradient keeps the same sign.
FIRST_STEP = 0.05
LARGEST_STEP = 0.5
SMALLEST_STEP = 1e-4
GROWTH = 1.2
SHRINKAGE = 0.5


@dataclass(frozen=True)
class Bags:
    """Labeled bags. Instance ``instances[i]`` has feature ``features[i]``; featureless instances are only counted."""

    labels: np.ndarray
    n_bare_instances: np.ndarray
    bag_of_instance: np.ndarray
    instances: np.ndarray
    features: np.ndarray


def hazards(logits: np.ndarray) -> np.ndarray:
    """Convert instance logits to hazards, ``-ln(1 - p)``, which are additive within a bag."""
    return np.logaddexp(0, logits)


def probabilities(hazard: np.ndarray) -> np.ndarray:
    """Convert hazards to probabilities by inverting ``-ln(1 - p)``."""
    return -np.expm1(-hazard)


def fit(bags: Bags, l1_penalties: np.ndarray) -> tuple[np.ndarray, float]:
    """Return the ``(weights, bias)`` with the lowest negative log-likelihood plus per-feature L1 penalty.

    The loss is bounded below by zero, so early stopping always triggers and no iteration limit is needed.
    """
    params = np.append(np.zeros(len(l1_penalties)), BIAS_PRIOR_MEAN)
    steps = np.full_like(params, FIRST_STEP)
    prev_grads = np.zeros_like(params)
    best_params, best_losses = params, [np.inf]
    while len(best_losses) <= PATIENCE or best_losses[-1] + 1 < (1 - TOLERANCE) * (
        best_losses[-PATIENCE] + 1
    ):
        loss, grads = loss_and_slopes(bags, l1_penalties, params[:-1], params[-1])
        best_params = params if loss < best_losses[-1] else best_params
        best_losses.append(min(loss, best_losses[-1]))

        grads[:-1][(params[:-1] == 0) & (grads[:-1] > 0)] = 0
        signs = np.sign(grads * prev_grads)
        steps = (
            steps * np.select([signs > 0, signs < 0], [GROWTH, SHRINKAGE], 1)
        ).clip(SMALLEST_STEP, LARGEST_STEP)
        prev_grads = np.where(signs < 0, 0, grads)
        params = params - steps * np.sign(prev_grads)
        params[:-1] = params[:-1].clip(min=0)
    return best_params[:-1], float(best_params[-1])


def loss_and_slopes(
    bags: Bags, l1_penalties: np.ndarray, weights: np.ndarray, bias: float
) -> tuple[float, np.ndarray]:
    """Compute the penalized negative log-likelihood and its gradient, ordered as weights followed by the bias."""
    logits = bias + np.bincount(
        bags.instances, weights[bags.features], len(bags.bag_of_instance)
    )
    instance_hazards = hazards(logits)
    bias_hazard = hazards(bias)
    bag_hazards = (
        np.bincount(bags.bag_of_instance, instance_hazards, len(bags.labels))
        + bags.n_bare_instances * bias_hazard
    )
    bag_probs = probabilities(bag_hazards)
    loss = np.where(bags.labels, -np.log(bag_probs), bag_hazards).sum()
    loss += l1_penalties @ weights + (bias - BIAS_PRIOR_MEAN) ** 2 / (
        2 * BIAS_PRIOR_VARIANCE
    )

    d_bag_hazards = 1 - bags.labels / bag_probs
    d_logits = d_bag_hazards[bags.bag_of_instance] * probabilities(instance_hazards)
    d_weights = (
        np.bincount(bags.features, d_logits[bags.instances], len(weights))
        + l1_penalties
    )
    d_bias = d_logits.sum() + d_bag_hazards @ bags.n_bare_instances * probabilities(
        bias_hazard
    )
    return float(loss), np.append(
        d_weights, d_bias + (bias - BIAS_PRIOR_MEAN) / BIAS_PRIOR_VARIANCE
    )
