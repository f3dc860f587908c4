"""Weak-supervision label model that estimates each rule's accuracy from agreement between rules, without labels.

Each document is either good or bad. A rule that does not abstain votes for the true class with its own accuracy,
conditionally independent of the other rules. Votes are 1 for good, -1 for bad and 0 for abstain.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Priors, and their weight as a pseudo-count of documents.
PRIOR_ACCURACY = 0.85
PRIOR_GOOD_SHARE = 0.7
PRIOR_WEIGHT = 10

# Rules are assumed to be better than chance, which makes the classes identifiable. Accuracies and the class
# prior are also bounded away from 0 and 1 so that other evidence can always outweigh them.
ACCURACY_RANGE = (0.55, 0.99)
GOOD_SHARE_RANGE = (0.05, 0.95)

_MAX_STEPS, _TOLERANCE = 500, 1e-9


@dataclass(frozen=True)
class LabelModel:
    good_share: float
    accuracies: tuple[float, ...]

    def probability(self, votes: list[Column]) -> Column:
        """Return the posterior probability that a document with these votes is good."""
        weighted_votes = (
            vote * float(_logit(accuracy))
            for vote, accuracy in zip(votes, self.accuracies, strict=True)
        )
        return 1 / (
            1 + F.exp(-sum(weighted_votes, F.lit(float(_logit(self.good_share)))))
        )


def fit_label_model(patterns: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Fit the model by expectation-maximization, given the distinct vote patterns and their document counts."""
    good_share = PRIOR_GOOD_SHARE
    accuracies = np.full(patterns.shape[1], PRIOR_ACCURACY)
    for _ in range(_MAX_STEPS):
        expected_good = counts / (
            1 + np.exp(-_logit(good_share) - patterns @ _logit(accuracies))
        )
        expected_correct = expected_good @ (patterns > 0) + (counts - expected_good) @ (
            patterns < 0
        )
        previous_params = np.append(accuracies, good_share)
        accuracies = np.clip(
            _smoothed_ratio(expected_correct, counts @ (patterns != 0), PRIOR_ACCURACY),
            *ACCURACY_RANGE
        )
        good_share = np.clip(
            _smoothed_ratio(expected_good.sum(), counts.sum(), PRIOR_GOOD_SHARE),
            *GOOD_SHARE_RANGE
        )
        if (
            np.abs(np.append(accuracies, good_share) - previous_params).max()
            < _TOLERANCE
        ):
            break
    return LabelModel(float(good_share), tuple(accuracies.tolist()))


def _smoothed_ratio(
    numerator: np.ndarray, denominator: np.ndarray, prior: float
) -> np.ndarray:
    return (numerator + PRIOR_WEIGHT * prior) / (denominator + PRIOR_WEIGHT)


def _logit(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))
