"""A linear classifier trained with positive-unlabelled (PU) learning.

See Kiryo, Niu, du Plessis and Sugiyama, "Positive-Unlabeled Learning with Non-Negative Risk
Estimator" (2017). An unlabelled example is positive with probability ``p``, the class prior. With no
negative examples, the negative-class risk is estimated as the risk on the unlabelled data minus ``p``
times the risk on the positives. Overfitting drives this estimate negative, so it is clipped at zero.
"""

from typing import NamedTuple, Protocol

import numpy as np


class Population(Protocol):
    """A set of examples, independent of where they are stored."""

    def loss_as_negatives(self, weights: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the mean sigmoid loss and its gradient, treating all examples as negative."""


class SparseExamples(NamedTuple):
    """A sparse COO matrix: example ``rows[i]`` has value ``values[i]`` for feature ``columns[i]``."""

    count: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def probabilities(self, weights: np.ndarray) -> np.ndarray:
        """Return the sigmoid score of each example. The last weight is the bias."""
        logits = (
            np.bincount(self.rows, weights[self.columns] * self.values, self.count)
            + weights[-1]
        )
        return 0.5 + 0.5 * np.tanh(logits / 2)

    def loss_as_negatives(self, weights: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the mean sigmoid loss and its gradient, treating all examples as negative."""
        return WeightedExamples(
            self, np.full(self.count, 1 / self.count)
        ).loss_as_negatives(weights)


class WeightedExamples(NamedTuple):
    """Examples weighted by the fraction of the population that each represents."""

    examples: SparseExamples
    shares: np.ndarray

    def loss_as_negatives(self, weights: np.ndarray) -> tuple[float, np.ndarray]:
        """Return these examples' contribution to the population's mean loss and its gradient."""
        _, rows, columns, values = self.examples
        scores = self.examples.probabilities(weights)
        logit_gradients = scores * (1 - scores) * self.shares
        gradient = np.bincount(
            columns, logit_gradients[rows] * values, len(weights) - 1
        )
        return (scores * self.shares).sum(), np.append(gradient, logit_gradients.sum())


def non_negative_risk(
    positives: SparseExamples, unlabelled: Population, prior: float, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the nnPU risk and update gradient, which pushes a negative-class risk below zero back up."""
    positive_loss, positive_gradient = positives.loss_as_negatives(weights)
    unlabelled_loss, unlabelled_gradient = unlabelled.loss_as_negatives(weights)
    negative_risk = unlabelled_loss - prior * positive_loss
    negative_gradient = unlabelled_gradient - prior * positive_gradient
    risk = prior * (1 - positive_loss) + max(negative_risk, 0.0)
    return risk, (
        negative_gradient - prior * positive_gradient
        if negative_risk >= 0
        else -negative_gradient
    )


def fit_weights(
    positives: SparseExamples,
    unlabelled: Population,
    prior: float,
    initial_weights: np.ndarray,
    penalty: float,
    steps: int = 400,
) -> np.ndarray:
    """Use Adam to minimise the risk plus ``penalty`` times the squared L2 distance from ``initial_weights``.

    Feature weights are constrained to be non-negative, so padding a text cannot lower its score.
    The bias is constrained to be negative, so a text with no features is classified as negative.
    """
    weights = initial_weights
    first_moment = 0.0
    second_moment = 0.0
    best_weights, best_cost = weights, np.inf
    for step in range(1, steps + 1):
        risk, gradient = non_negative_risk(positives, unlabelled, prior, weights)
        if (
            cost := risk + penalty * np.square(weights - initial_weights).sum()
        ) < best_cost:
            best_weights, best_cost = weights, cost
        gradient += 2 * penalty * (weights - initial_weights)
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.999 * second_moment + 0.001 * gradient**2
        weights = weights - 0.1 * first_moment / (1 - 0.9**step) / (
            np.sqrt(second_moment / (1 - 0.999**step)) + 1e-12
        )
        weights = np.append(weights[:-1].clip(min=0), min(weights[-1], -1.0))
    return best_weights
