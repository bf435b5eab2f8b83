"""Generative label model for labelling functions (LFs) that either fire or abstain, fitted to vote pattern counts.

Given the latent label, each LF depends on at most one other. The dependencies form a maximum spanning tree over the
correlations (Chow and Liu, 1968), so correlated LFs are not counted as independent evidence. Expectation maximisation
alternates between estimating the label posteriors and fitting the tree and its firing rates.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Prior firing rates for label 0 and label 1, used to smooth each rate with a pseudo-count of one document.
PRIOR_RATES = np.array([0.001, 0.2])
N_ITERATIONS = 30


class LabelModel(NamedTuple):
    """Fitted parameters of the label model.

    ``rates[label, lf, parent_vote]`` is the probability that an LF fires; the root's parent is -1. ``accuracies`` holds
    the probability of label 1 given that each LF fires, and ``correlations`` holds the pairwise LF correlations
    conditional on the label.
    """

    prior: np.ndarray
    parents: np.ndarray
    rates: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of votes."""
        rates = self.rates[
            :, np.arange(votes.shape[1]), _parent_votes(votes, self.parents)
        ]
        log_joint = (
            np.log(np.where(votes, rates, 1 - rates)).sum(axis=2)
            + np.log(self.prior)[:, None]
        )
        return np.exp(log_joint[1] - np.logaddexp(*log_joint))


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
) -> LabelModel:
    """Fit the model to binary vote patterns, given their ``counts`` and ``labels`` (0, 1, or NaN if unlabelled).

    Labelled rows are upweighted to at least the total weight of unlabelled rows, which keeps the latent label aligned
    with the ground truth.
    """
    is_labelled = ~np.isnan(labels)
    weights = counts * np.where(
        is_labelled,
        max(counts[~is_labelled].sum() / max(counts[is_labelled].sum(), 1), 1),
        1,
    )
    posterior = 1 - 0.5 ** votes.sum(axis=1)
    for _ in range(N_ITERATIONS):
        posterior = np.where(is_labelled, labels, posterior)
        model = _fit_max_likelihood(
            votes, np.array([weights * (1 - posterior), weights * posterior])
        )
        posterior = model.posterior(votes)
    return model


def _fit_max_likelihood(votes: np.ndarray, weights: np.ndarray) -> LabelModel:
    """Run the M-step: fit the model to the votes, using ``weights[label]`` as the row weights for each label."""
    totals = weights.sum(axis=1) + 1
    fire_counts = weights @ votes
    covariance = sum(
        (votes - f / n).T * w @ (votes - f / n)
        for w, f, n in zip(weights, fire_counts, totals)
    )
    std = np.sqrt(np.diag(covariance) + 1)
    correlations = covariance / np.outer(std, std)
    parents = _max_spanning_tree(np.abs(correlations))
    parent_masks = [_parent_votes(votes, parents) == vote for vote in (0, 1)]
    marginal_rates = (fire_counts + PRIOR_RATES[:, None]) / totals[:, None]
    rates = np.stack(
        [
            (weights @ (votes * mask) + marginal_rates) / (weights @ mask + 1)
            for mask in parent_masks
        ],
        axis=2,
    )
    accuracies = (fire_counts[1] + 0.5) / (fire_counts.sum(axis=0) + 1)
    return LabelModel(
        totals / totals.sum(),
        parents,
        rates.clip(1e-12, 1 - 1e-12),
        accuracies,
        correlations,
    )


def _max_spanning_tree(edge_weights: np.ndarray) -> np.ndarray:
    """Return each LF's parent in the maximum spanning tree rooted at LF 0, using Prim's algorithm."""
    parents = np.full(len(edge_weights), -1)
    in_tree = np.arange(len(edge_weights)) == 0
    while not in_tree.all():
        parent, child = divmod(
            np.where(np.outer(in_tree, ~in_tree), edge_weights, -1).argmax(),
            len(edge_weights),
        )
        parents[child], in_tree[child] = parent, True
    return parents


def _parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return np.where(parents >= 0, votes[:, parents], 0)
