"""Weak supervision from noisy labelers that vote 1, -1 or 0 (Dawid and Skene, 1979; Ratner et al., 2016).

Both models are fitted on distinct patterns weighted by count, so their input size is independent of corpus size.
"""

from __future__ import annotations

import numpy as np

# The prior on labeler reliability, and its strength as an equivalent number of observed votes.
_PRIOR_RELIABILITY = 0.9
_PRIOR_PSEUDO_COUNT = 20
# Strength of the L2 regularization toward the classifier weights implied by the reliabilities.
_L2_PENALTY = 2.0
# Sample weight of the augmented examples in which one labeler's vote is masked.
_MASKED_VOTE_WEIGHT = 0.1


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, prior: float
) -> np.ndarray:
    """Estimate each labeler's accuracy when it does not abstain, using expectation-maximisation.

    ``prior`` is the prior probability that a span is positive. Only spans with multiple votes are used,
    since a single vote carries no information about agreement.
    """
    vote_weights = (votes != 0) * (counts * (np.count_nonzero(votes, axis=1) > 1))[
        :, None
    ]
    reliabilities = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    for _ in range(500):
        posterior = soft_labels(votes, reliabilities, prior)[:, None]
        correct = (vote_weights * np.where(votes > 0, posterior, 1 - posterior)).sum(
            axis=0
        )
        accuracy = (correct + _PRIOR_PSEUDO_COUNT * _PRIOR_RELIABILITY) / (
            vote_weights.sum(axis=0) + _PRIOR_PSEUDO_COUNT
        )
        reliabilities, previous = accuracy.clip(0.5, 0.99), reliabilities
        if np.allclose(reliabilities, previous, rtol=0, atol=1e-9):
            break
    return reliabilities


def soft_labels(
    votes: np.ndarray, reliabilities: np.ndarray, prior: float
) -> np.ndarray:
    """Return the posterior probability that each span is positive, given its votes."""
    return _sigmoid(_logit(prior) + votes @ _logit(reliabilities))


def fit_classifier(
    votes: np.ndarray,
    span_features: np.ndarray,
    counts: np.ndarray,
    reliabilities: np.ndarray,
    prior: float,
) -> np.ndarray:
    """Fit logistic regression on the soft labels. Return the bias, then vote weights, then span feature weights.

    Each pattern is augmented with copies that mask one vote. This trains the model to fall back on the
    span features, which no labeler uses, when a labeler abstains.
    """
    n_labelers = votes.shape[1]
    views = [
        votes,
        *(
            votes * (np.arange(n_labelers) != masked_index)
            for masked_index in range(n_labelers)
        ),
    ]
    features = np.vstack(
        [np.column_stack([np.ones(len(votes)), view, span_features]) for view in views]
    )
    labels = np.tile(soft_labels(votes, reliabilities, prior), len(views))
    sample_weight = np.concatenate(
        [counts, np.tile(counts * _MASKED_VOTE_WEIGHT, n_labelers)]
    )
    prior_mean = np.concatenate(
        [[_logit(prior)], _logit(reliabilities), np.zeros(span_features.shape[1])]
    )

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return sample_weight @ (
            np.logaddexp(0, logits) - labels * logits
        ) + _L2_PENALTY / 2 * np.sum((weights - prior_mean) ** 2)

    weights = prior_mean
    for _ in range(50):
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (sample_weight * (probs - labels)) + _L2_PENALTY * (
            weights - prior_mean
        )
        hessian = features.T * (
            sample_weight * probs * (1 - probs)
        ) @ features + _L2_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        weights = min((weights - step / 2**halvings for halvings in range(8)), key=loss)
        if np.abs(step).max() < 1e-8:
            break
    return weights


def _logit(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
