"""Weak supervision: train a classifier from noisy labeler votes, without ground-truth labels.

Votes and features are discrete, so Spark aggregates any number of examples into a count table with
at most one row per combination. Both the label model and the classifier are fitted to that table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Priors for labeler accuracy and positive rate, and their weight as a pseudo-count.
_PRIOR_ACCURACY = 0.85
_PRIOR_SHARE = 0.25
_PRIOR_WEIGHT = 20
# Clipping bounds: labelers are better than chance, and an example with no votes is not positive.
_ACCURACIES, _SHARES = (0.7, 0.99), (0.2, 0.4)
_TOLERANCE = 1e-8
_MAX_ITERATIONS = 1_000


@dataclass(frozen=True)
class WeakClassifier:
    """A logistic regression trained on labels inferred from labeler votes."""

    #: Accuracy of each labeler when it does not abstain, estimated by expectation-maximisation.
    accuracies: dict[str, float]
    #: The classifier's intercept for each ``kind`` of example, and its weight for each column.
    intercepts: dict[str, float]
    weights: dict[str, float]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        kinds: Sequence[str],
        vote_cols: Sequence[str],
        flag_cols: Sequence[str],
    ) -> WeakClassifier:
        """Fit on ``vote_cols`` (1, -1, or 0 to abstain) and ``flag_cols`` (0/1 features)."""
        columns = [*vote_cols, *flag_cols]
        count_rows = sorted(examples.groupBy("kind", *columns).count().collect())
        kind_one_hot = np.eye(len(kinds))[[kinds.index(row[0]) for row in count_rows]]
        matrix = np.array([row[1:] for row in count_rows], float).reshape(
            -1, len(columns) + 1
        )
        features, counts = matrix[:, :-1], matrix[:, -1]
        positive_rates, accuracies, soft_labels = estimate_reliabilities(
            kind_one_hot, features[:, : len(vote_cols)], counts
        )
        prior_weights = np.concatenate(
            [_logit(positive_rates), _logit(accuracies), np.zeros(len(flag_cols))]
        )
        coefficients = _fit_logistic_regression(
            np.hstack([kind_one_hot, features]), soft_labels, counts, prior_weights
        ).tolist()
        return cls(
            dict(zip(vote_cols, accuracies.tolist())),
            dict(zip(kinds, coefficients)),
            dict(zip(columns, coefficients[len(kinds) :])),
        )

    def probability(self) -> Column:
        """Return the probability that an example is positive."""
        intercepts = F.create_map(
            *(F.lit(x) for pair in self.intercepts.items() for x in pair)
        )
        terms = (F.col(name) * weight for name, weight in self.weights.items())
        return 1 / (1 + F.exp(-sum(terms, intercepts[F.col("kind")])))


def estimate_reliabilities(
    kind_one_hot: np.ndarray, votes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Estimate the positive rate per kind, accuracy per labeler and positive probability per row.

    Uses expectation-maximisation, assuming independent labeler errors (Dawid and Skene, 1979).
    """
    positive_rates = np.full(kind_one_hot.shape[1], _PRIOR_SHARE)
    accuracies = np.full(votes.shape[1], _PRIOR_ACCURACY)
    soft_labels = np.zeros(len(counts))
    for _ in range(_MAX_ITERATIONS):
        previous_labels = soft_labels
        soft_labels = _sigmoid(
            kind_one_hot @ _logit(positive_rates) + votes @ _logit(accuracies)
        )
        if np.allclose(previous_labels, soft_labels, rtol=0, atol=_TOLERANCE):
            break
        n_positive = counts * soft_labels
        n_negative = counts * (1 - soft_labels)
        n_correct = n_positive @ (votes > 0) + n_negative @ (votes < 0)
        accuracies = _smoothed_rate(
            n_correct, counts @ (votes != 0), _PRIOR_ACCURACY
        ).clip(*_ACCURACIES)
        positive_rates = _smoothed_rate(
            n_positive @ kind_one_hot, counts @ kind_one_hot, _PRIOR_SHARE
        ).clip(*_SHARES)
    return positive_rates, accuracies, soft_labels


def _fit_logistic_regression(
    features: np.ndarray,
    soft_labels: np.ndarray,
    counts: np.ndarray,
    prior_weights: np.ndarray,
) -> np.ndarray:
    """Fit a logistic regression to each row's most likely label, weighted by count and confidence.

    Weights are L2-regularized towards ``prior_weights``, so small corpora fall back on the votes.
    Each step minimises a quadratic upper bound on the loss, so it cannot overshoot.
    """
    targets = soft_labels > 0.5
    sample_weights = counts * np.abs(2 * soft_labels - 1)
    l2_penalty = _PRIOR_WEIGHT + 0.01 * sample_weights.sum()
    hessian_bound = features.T * sample_weights @ features / 4 + l2_penalty * np.eye(
        len(prior_weights)
    )
    weights = prior_weights
    for _ in range(_MAX_ITERATIONS):
        errors = sample_weights * (_sigmoid(features @ weights) - targets)
        step = np.linalg.solve(
            hessian_bound, errors @ features + l2_penalty * (weights - prior_weights)
        )
        weights = weights - step
        if np.abs(step).max() < _TOLERANCE:
            break
    return weights


def _smoothed_rate(
    successes: np.ndarray, trials: np.ndarray, prior: float
) -> np.ndarray:
    return (successes + _PRIOR_WEIGHT * prior) / (trials + _PRIOR_WEIGHT)


def _logit(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-logits))
