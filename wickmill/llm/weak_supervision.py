"""Weak supervision: a label model fitted to labeler votes without ground truth, and a classifier fitted to its output."""

from typing import NamedTuple

import numpy as np

from wickmill.llm.gru import sigmoid

# Prior probability of a labeler voting -1, 0 or 1, for a negative (first row) and a positive (second row) example.
_PRIOR_VOTE_RATES = np.array([[0.25, 0.70, 0.05], [0.02, 0.48, 0.50]])
_PRIOR_PSEUDOCOUNT = 10
_PRIOR_POSITIVE_RATE = 0.05
_TOLERANCE = 1e-7
_MAX_ITERATIONS = 1000


class LabelModel(NamedTuple):
    """The positive class prior (``share``) and the conditional vote ``rates``, shaped (labeler, class, vote)."""

    share: float
    rates: np.ndarray

    def probabilities(self, votes: np.ndarray) -> np.ndarray:
        """Return the positive class probability for each row of votes, assuming independent labeler errors."""
        log_likelihood_ratios = np.log(self.rates[:, 1] / self.rates[:, 0])[
            np.arange(len(self.rates)), votes + 1
        ]
        return sigmoid(
            np.log(self.share / (1 - self.share)) + log_likelihood_ratios.sum(axis=1)
        )

    def reliabilities(self) -> np.ndarray:
        """Return each labeler's estimated accuracy, excluding abstentions."""
        joint = self.rates * np.array([1 - self.share, self.share])[:, None]
        return (joint[:, 0, 0] + joint[:, 1, 2]) / joint[:, :, ::2].sum(axis=(1, 2))


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, known_labels: np.ndarray
) -> tuple[LabelModel, np.ndarray]:
    """Fit a Dawid-Skene (1979) model by expectation-maximization and return it with each row's probability.

    Rows are distinct vote patterns, weighted by ``counts``. A non-NaN value in ``known_labels`` fixes the row's class.
    The prior vote rates are weighted by a small pseudocount plus a fixed fraction of the data. This stops a single
    labeler from inflating its own estimated accuracy, no matter how often it votes.
    """
    weighted_votes = (votes[:, :, None] == [-1, 0, 1]) * counts[:, None, None]
    model = LabelModel(0.3, np.tile(_PRIOR_VOTE_RATES, (votes.shape[1], 1, 1)))
    labels = np.inf
    for _ in range(_MAX_ITERATIONS):
        previous_labels = labels
        labels = np.where(
            np.isnan(known_labels), model.probabilities(votes), known_labels
        )
        if np.abs(labels - previous_labels).max() < _TOLERANCE:
            break
        expected_counts = np.einsum(
            "rlv,cr->lcv", weighted_votes, np.stack([1 - labels, labels])
        )
        expected_counts += (
            _PRIOR_PSEUDOCOUNT
            + _PRIOR_POSITIVE_RATE * expected_counts.sum(axis=2, keepdims=True)
        ) * _PRIOR_VOTE_RATES
        positive_rate = (counts @ labels + 0.3 * _PRIOR_PSEUDOCOUNT) / (
            counts.sum() + _PRIOR_PSEUDOCOUNT
        )
        model = LabelModel(
            positive_rate, expected_counts / expected_counts.sum(axis=2, keepdims=True)
        )
    return model, labels


def fit_logistic(
    feature_ids: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    num_features: int,
    intercept: float,
    num_steps: int,
    l2_penalty: float,
) -> np.ndarray:
    """Fit logistic regression coefficients to soft labels using AdaGrad on the expected log loss.

    Each row of ``feature_ids`` lists an example's active features as indices below ``num_features``.
    """
    coefficients = np.zeros(num_features)
    squared_grad_sums = np.full(num_features, 1.0)
    for _ in range(num_steps):
        errors = weights * (
            sigmoid(coefficients[feature_ids].sum(axis=1) + intercept) - labels
        )
        gradient = (
            np.bincount(
                feature_ids.ravel(),
                np.repeat(errors, feature_ids.shape[1]),
                num_features,
            )
            + l2_penalty * coefficients
        )
        squared_grad_sums += gradient**2
        coefficients -= gradient / np.sqrt(squared_grad_sums)
    return coefficients
