"""A generative label model for noisy labeling functions (LFs), fitted to vote pattern counts.

Given the true label, each LF votes 1 with a probability conditioned on one other LF. These
dependencies form a Chow-Liu tree (Chow and Liu, 1968), so correlated LFs are not treated as
independent evidence. The tree and the probabilities are estimated by expectation maximisation.
"""

from dataclasses import dataclass

import numpy as np

_MAX_ITERATIONS = 2000
_SMOOTHING = 1.0


@dataclass(frozen=True)
class LabelModel:
    """Fitted parameters: the prior for label 1, each LF's parent and the conditional probabilities.

    `chances[label, lf, parent_vote]` is the probability that an LF votes 1. `accuracies[label, lf]`
    is its per-class accuracy, and `correlations` holds the pairwise LF correlations conditional on
    the label. The root of the tree is its own parent.
    """

    prior: float
    parents: np.ndarray
    chances: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of 0/1 votes."""
        vote_probs = self.chances[:, np.arange(votes.shape[1]), votes[:, self.parents]]
        log_likelihood_0, log_likelihood_1 = np.log(
            np.where(votes, vote_probs, 1 - vote_probs)
        ).sum(axis=2)
        return sigmoid(
            log_likelihood_1 - log_likelihood_0 + np.log(self.prior / (1 - self.prior))
        )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
) -> LabelModel:
    """Fit a model to rows of 0/1 votes weighted by `counts`, with labels 0, 1 or NaN (unknown).

    Labels are optional. If both classes are present, labelled rows get at least as much total weight
    as unlabelled rows, which keeps the latent class from drifting to an unrelated feature.
    """
    is_labelled = ~np.isnan(labels)
    weights = counts.astype(float)
    posteriors = np.where(is_labelled, labels, 1 - 0.6 ** votes.sum(axis=1))
    if len(set(labels[is_labelled])) == 2:
        weights[~is_labelled] *= min(
            1, weights[is_labelled].sum() / max(weights[~is_labelled].sum(), 1)
        )
        model = _estimate_parameters(
            votes[is_labelled], weights[is_labelled], posteriors[is_labelled]
        )
    else:
        model = _estimate_parameters(votes, weights, posteriors)
    for _ in range(_MAX_ITERATIONS):
        posteriors, prev_posteriors = (
            np.where(is_labelled, labels, model.posterior(votes)),
            posteriors,
        )
        if np.allclose(posteriors, prev_posteriors, rtol=0, atol=1e-5):
            break
        model = _estimate_parameters(votes, weights, posteriors)
    return model


def _estimate_parameters(
    votes: np.ndarray, weights: np.ndarray, posteriors: np.ndarray
) -> LabelModel:
    lf_indices = np.arange(votes.shape[1])
    weights_by_label = np.stack([weights * (1 - posteriors), weights * posteriors])
    one_hot_votes = np.stack([1 - votes, votes]).astype(float)
    # Weighted counts for each pair of LFs a and b, indexed as [label, vote_a, vote_b, a, b].
    joint_counts = np.einsum(
        "ln,xna,ynb->lxyab",
        weights_by_label,
        one_hot_votes,
        one_hot_votes,
        optimize=True,
    )
    class_totals = weights_by_label.sum(axis=1) + _SMOOTHING
    priors = class_totals / class_totals.sum()

    # Smooth towards each LF's overall rate, so that an LF that never votes 1 is uninformative.
    overall_rates = (weights @ votes + _SMOOTHING / 2) / (weights.sum() + _SMOOTHING)
    rates = (weights_by_label @ votes + _SMOOTHING * overall_rates) / class_totals[
        :, None
    ]
    marginals = np.stack([1 - rates, rates], axis=1)
    independent = np.einsum("lxa,lyb->lxyab", marginals, marginals)
    joint = (joint_counts + _SMOOTHING * independent) / class_totals[
        :, None, None, None, None
    ]
    parents = _maximum_spanning_tree(
        np.einsum("l,lxyab->ab", priors, joint * np.log(joint / independent))
    )

    parent_joint = joint[:, :, :, lf_indices, parents]
    conditional_probs = (parent_joint[:, 1] / parent_joint.sum(axis=1)).transpose(
        0, 2, 1
    )
    conditional_probs[:, 0] = rates[:, :1]
    covariance = np.einsum("l,lab->ab", priors, (joint - independent)[:, 1, 1])
    std_devs = np.sqrt(priors @ (rates * (1 - rates)))
    correlations = covariance / np.outer(std_devs, std_devs)
    np.fill_diagonal(correlations, 1)
    accuracies = np.stack([1 - rates[0], rates[1]])
    return LabelModel(
        priors[1],
        parents,
        conditional_probs.clip(1e-9, 1 - 1e-9),
        accuracies,
        correlations,
    )


def _maximum_spanning_tree(edge_weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning tree, using Prim's algorithm from node 0."""
    parents = np.zeros(len(edge_weights), int)
    in_tree = np.arange(len(edge_weights)) == 0
    while not in_tree.all():
        cut_weights = np.where(in_tree[:, None] & ~in_tree, edge_weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents
