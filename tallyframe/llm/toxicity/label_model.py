"""Generative label model for weak supervision, based on data programming (Ratner et al., 2016).

The probability that a voter (labelling function) fires depends on the latent label and on one other voter, its parent.
The parents form a Chow-Liu tree (Chow and Liu, 1968) of the strongest class-conditional dependencies, so correlated
voters are not double-counted. The model is fitted to vote pattern counts by expectation-maximisation (EM).

A tree cannot capture every dependency, so unlabelled documents can bias the estimate for an entire pattern. When a
pattern has hand labels, the model's prediction is therefore used only as a prior, which those labels update.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

UNLABELLED = -1

_MAX_ROUNDS = 200
_TOLERANCE = 1e-6

# Pseudo-count, in documents, used to shrink each rate towards a pooled estimate.
_SMOOTHING = 1.0

# Weight of the model's prediction for a vote pattern, as an equivalent number of hand labels.
_MODEL_PRIOR_WEIGHT = 3.0


class LabelCounts(NamedTuple):
    """Sorted vote patterns with the number of labelled and positive documents for each."""

    patterns: np.ndarray
    labelled: np.ndarray
    ones: np.ndarray


@dataclass(frozen=True)
class LabelModel:
    """Fitted model. ``rates[label, voter, parent_vote]`` is the firing probability; a root voter is its own parent.

    ``accuracies`` holds P(label = 1 | voter fires); ``correlations`` holds the within-class voter correlations.
    """

    prior: float
    parents: np.ndarray
    rates: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray
    hand_labels: LabelCounts

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each vote pattern."""
        votes = _bits(patterns, len(self.parents))
        log_odds = np.log(self.prior / (1 - self.prior))
        for voter, parent in enumerate(self.parents):
            rates = self.rates[:, voter, votes[parent].astype(int)]
            likelihoods = np.where(votes[voter], rates, 1 - rates)
            log_odds = log_odds + np.log(likelihoods[1] / likelihoods[0])
        known_patterns, labelled, positives = self.hand_labels
        idx = np.searchsorted(known_patterns, patterns, side="right") - 1
        labelled, positives = (
            np.where(known_patterns[idx] == patterns, n[idx], 0)
            for n in (labelled, positives)
        )
        return (positives + _MODEL_PRIOR_WEIGHT * (1 + np.tanh(log_odds / 2)) / 2) / (
            labelled + _MODEL_PRIOR_WEIGHT
        )


def fit_label_model(
    patterns: np.ndarray, labels: np.ndarray, counts: np.ndarray, voters: int
) -> LabelModel:
    """Fit the model to document ``counts`` per (pattern, label) pair. Most labels may be ``UNLABELLED``.

    Known labels are held fixed. The first EM run assumes conditionally independent voters to separate the classes;
    the second uses a dependency tree built from the remaining within-class correlation.
    """
    votes = _bits(patterns, voters)
    is_labelled = labels != UNLABELLED
    posteriors = np.where(is_labelled, labels, 1 - 0.5 ** votes.sum(axis=0))
    known_patterns = np.union1d(patterns[is_labelled], [0])
    idx = np.searchsorted(known_patterns, patterns[is_labelled])
    labelled = counts[is_labelled]
    totals = (
        np.bincount(idx, weights, len(known_patterns))
        for weights in (labelled, labelled * labels[is_labelled])
    )
    hand_labels = LabelCounts(known_patterns, *totals)
    parents = np.arange(voters)
    for _ in range(2):
        for _ in range(_MAX_ROUNDS):
            tables = _pairwise_contingency_tables(
                votes, np.stack([counts * (1 - posteriors), counts * posteriors])
            )
            model = _estimate_parameters(tables, parents, hand_labels)
            previous = posteriors
            posteriors = np.where(is_labelled, labels, model.posterior(patterns))
            if np.abs(posteriors - previous).max(initial=0) < _TOLERANCE:
                break
        parents = _build_dependency_tree(tables)
    return model


def _bits(patterns: np.ndarray, voters: int) -> np.ndarray:
    return np.array([patterns >> voter & 1 == 1 for voter in range(voters)])


def _pairwise_contingency_tables(votes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return ``tables[label, i, j, a, b]``, the weighted document count where voter i votes a and voter j votes b."""
    both = np.array(
        [[votes[:, fired] @ weight[fired] for fired in votes] for weight in weights]
    )
    marginals = np.einsum("lii->li", both)
    only_first = marginals[:, :, None] - both
    only_second = marginals[:, None, :] - both
    neither = weights.sum(axis=1)[:, None, None] - both - only_first - only_second
    return np.moveaxis(
        np.array([[neither, only_second], [only_first, both]]), (0, 1), (3, 4)
    ).clip(0)


def _estimate_parameters(
    tables: np.ndarray, parents: np.ndarray, hand_labels: LabelCounts
) -> LabelModel:
    voter_ids = np.arange(len(parents))
    sizes = tables[:, 0, 0].sum(axis=(1, 2))
    fired = tables[:, voter_ids, voter_ids, 1, 1]
    pooled_rates = (fired.sum(axis=0) + _SMOOTHING / 2) / (sizes.sum() + _SMOOTHING)
    class_rates = (fired + _SMOOTHING * pooled_rates) / (sizes[:, None] + _SMOOTHING)
    joint_counts = np.where(
        (parents != voter_ids)[:, None, None], tables[:, voter_ids, parents], 0
    )
    rates = (joint_counts[:, :, 1] + _SMOOTHING * class_rates[:, :, None]) / (
        joint_counts.sum(axis=2) + _SMOOTHING
    )

    prior = (sizes[1] + _SMOOTHING / 2) / (sizes.sum() + _SMOOTHING)
    accuracies = (
        prior * class_rates[1] / (prior * class_rates[1] + (1 - prior) * class_rates[0])
    )
    covariances = (
        tables[..., 1, 1]
        - fired[:, :, None] * fired[:, None] / sizes.clip(1e-9)[:, None, None]
    ).sum(axis=0)
    scales = np.sqrt(np.diag(covariances).clip(1e-9))
    return LabelModel(
        prior,
        parents,
        rates,
        accuracies,
        covariances / np.outer(scales, scales),
        hand_labels,
    )


def _build_dependency_tree(tables: np.ndarray) -> np.ndarray:
    """Select parents with Prim's algorithm. An edge's log-likelihood gain must exceed its two-parameter BIC penalty."""
    tables = tables + 1e-9
    totals = tables.sum(axis=(3, 4), keepdims=True)
    expected = (
        tables.sum(axis=3, keepdims=True) * tables.sum(axis=4, keepdims=True) / totals
    )
    gains = (tables * np.log(tables / expected)).sum(axis=(0, 3, 4)) - np.log(
        totals[:, 0, 0].sum() + 2
    )
    parents = np.arange(len(gains))
    visited = np.arange(len(gains)) == 0
    while not visited.all():
        candidate_gains = np.where(np.outer(visited, ~visited), gains, -np.inf)
        parent, voter = np.unravel_index(
            candidate_gains.argmax(), candidate_gains.shape
        )
        visited[voter] = True
        if gains[parent, voter] > 0:
            parents[voter] = parent
    return parents
