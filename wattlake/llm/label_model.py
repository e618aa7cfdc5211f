"""Generative model of noisy, correlated labeling functions, fitted by expectation-maximisation.

Each document is clean or toxic. Given that label, each labeling function (LF) fires with a
probability that may depend on one parent LF. Parents come from the tree that maximises mutual
information (Chow and Liu, 1968), so redundant LFs are not double-counted.
"""

from dataclasses import dataclass

import numpy as np

from wattlake.llm.linear import softmax

UNLABELLED = -1
PSEUDO_COUNT = 0.1
# Redundant LFs correlate in both classes. Pairs below this in either class count as independent.
MIN_CORRELATION = 0.2
MAX_STEPS, TOLERANCE = 100, 1e-6


@dataclass(frozen=True)
class LabelModel:
    """Label `priors`, dependency tree and conditional table `chances[label, LF, parent vote, vote]`.

    A root is its own parent. `accuracies` holds each LF's estimated precision, P(toxic | LF fires).
    `correlations` holds the pairwise LF correlations, taking the minimum over the two classes.
    """

    priors: np.ndarray
    parents: np.ndarray
    chances: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def posteriors(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probabilities of clean and toxic for each row of 0/1 votes."""
        return softmax(self.log_chances(votes))

    def log_chances(self, votes: np.ndarray) -> np.ndarray:
        """Return the joint log probability of each row of votes and each label."""
        votes = votes.astype(int)
        lf_indices = np.arange(len(self.parents))
        log_likelihoods = np.log(self.chances)[
            :, lf_indices, votes[:, self.parents], votes
        ].sum(axis=2)
        return log_likelihoods.T + np.log(self.priors)


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
) -> LabelModel:
    """Fit a label model to the patterns in `votes`, weighted by their `counts`.

    Labels are optional; those given as 0 or 1 are held fixed. EM runs from two initialisations:
    one treats any vote as toxic, and the other uses only low-coverage LFs, since a group of
    high-coverage LFs can be mistaken for a class. Returns the fit with the higher likelihood.
    """
    is_label_allowed = (labels == UNLABELLED)[:, None] | (labels[:, None] == [0, 1])

    def run_em(initial_labels: np.ndarray) -> tuple[float, LabelModel]:
        posteriors = np.eye(2)[np.where(labels == UNLABELLED, initial_labels, labels)]
        for _ in range(MAX_STEPS):
            model = _estimate_parameters(votes, posteriors * counts[:, None])
            log_probs = np.where(is_label_allowed, model.log_chances(votes), -np.inf)
            prev_posteriors = posteriors
            posteriors = softmax(log_probs)
            if np.allclose(posteriors, prev_posteriors, rtol=0, atol=TOLERANCE):
                break
        return counts @ np.logaddexp.reduce(log_probs, axis=1), model

    vote_counts = counts @ votes
    is_low_coverage = vote_counts * np.count_nonzero(vote_counts) <= vote_counts.sum()
    fits = run_em(votes.any(axis=1)), run_em(votes[:, is_low_coverage].any(axis=1))
    return max(fits, key=lambda fit: fit[0])[1]


def _estimate_parameters(votes: np.ndarray, weights: np.ndarray) -> LabelModel:
    num_lfs = votes.shape[1]
    lf_indices = np.arange(num_lfs)
    one_hot_votes = np.eye(2)[votes.astype(int)].reshape(-1, 2 * num_lfs)
    cooccurrences = np.array(
        [one_hot_votes.T @ (one_hot_votes * weight[:, None]) for weight in weights.T]
    )
    # joint[label, LF a, LF b, a's vote, b's vote]
    joint = (
        cooccurrences.reshape(2, num_lfs, 2, num_lfs, 2).transpose(0, 1, 3, 2, 4)
        + PSEUDO_COUNT
    )
    label_totals = joint[:, 0, 0].sum(axis=(1, 2))
    priors = label_totals / label_totals.sum()
    joint = joint / label_totals[:, None, None, None, None]
    marginals = joint[:, lf_indices, lf_indices].sum(axis=3)
    marginal_products = marginals[:, :, None, :, None] * marginals[:, None, :, None, :]

    variances = marginals.prod(axis=2)
    std_products = np.sqrt(variances[:, :, None] * variances[:, None, :])
    correlations = ((joint - marginal_products)[..., 1, 1] / std_products).min(axis=0)

    mutual_info = np.tensordot(
        priors, (joint * np.log(joint / marginal_products)).sum(axis=(3, 4)), 1
    )
    tree = _maximum_spanning_tree(
        np.where(correlations >= MIN_CORRELATION, mutual_info, 0.0)
    )
    parents = np.where(
        correlations[tree, lf_indices] >= MIN_CORRELATION, tree, lf_indices
    )
    conditional_probs = joint[:, parents, lf_indices] / marginals[:, parents, :, None]
    conditional_probs[:, parents == lf_indices] = marginals[
        :, parents == lf_indices, None
    ]

    firing_probs = priors[:, None] * marginals[:, :, 1]
    return LabelModel(
        priors,
        parents,
        conditional_probs,
        firing_probs[1] / firing_probs.sum(axis=0),
        correlations,
    )


def _maximum_spanning_tree(weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in a maximum spanning tree rooted at node 0 (Prim's algorithm)."""
    parents = np.zeros(len(weights), int)
    in_tree = np.arange(len(weights)) == 0
    while not in_tree.all():
        cut_weights = np.where(np.outer(in_tree, ~in_tree), weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents
