"""A generative model of noisy, correlated labelling functions (LFs) given a latent binary label.

Conditioned on the label, the LFs form a tree (Chow and Liu, 1968): each fires with a probability
that depends on the label and on whether its parent fired. An LF that duplicates another therefore
adds no evidence. Expectation maximization learns both the tree and the probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tillwatch.llm.scoring.lasso import sigmoid

_MAX_ITERATIONS = 100
_TOLERANCE = 1e-5
# Prior firing rates for labels 0 and 1, each with a pseudo-count of `_PRIOR_ROWS` rows. The
# asymmetric prior also determines which latent class is label 1.
_PRIOR_RATES = (0.002, 0.2)
_PRIOR_ROWS = 10.0
_SUFFICIENT_LABELS = 2000
_UNLABELLED_WEIGHT = 0.1


@dataclass(frozen=True)
class LabelModel:
    """A tree-structured label model. The root LF has parent -1.

    `rates[label, lf, parent fired]` is the probability that an LF fires, and
    `moments[label, i, j]` is the probability that both i and j fire.
    """

    prevalence: float
    parents: np.ndarray
    rates: np.ndarray
    moments: np.ndarray

    @property
    def firing_rates(self) -> np.ndarray:
        """The probability that each LF fires, given each label."""
        return np.diagonal(self.moments, axis1=1, axis2=2)

    @property
    def accuracies(self) -> np.ndarray:
        """The precision of each LF: the probability of label 1 given that it fires."""
        false_pos, true_pos = self.firing_rates * [
            [1 - self.prevalence],
            [self.prevalence],
        ]
        return true_pos / (true_pos + false_pos)

    @property
    def correlations(self) -> np.ndarray:
        """The pairwise correlations between LFs, given each label."""
        means = self.firing_rates[:, :, None]
        stddevs = np.sqrt(means * (1 - means))
        return (self.moments - means * means.mT) / (stddevs * stddevs.mT)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of a boolean matrix, one column per LF."""
        log_odds = np.full(len(votes), np.log(self.prevalence / (1 - self.prevalence)))
        for lf, parent in enumerate(self.parents):
            rates = self.rates[:, lf, votes[:, parent].astype(int)]
            likelihoods = np.where(votes[:, lf], rates, 1 - rates)
            log_odds += np.log(likelihoods[1] / likelihoods[0])
        return sigmoid(log_odds)


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
) -> LabelModel:
    """Fit to distinct rows of `votes`, weighted by `counts`. `labels` is NaN for unlabelled rows.

    With at least `_SUFFICIENT_LABELS` labelled rows, the total unlabelled weight is capped at a
    tenth of the labelled weight (Nigam et al., 2000). Otherwise a large corpus could make the
    latent class drift away from the intended label.
    """
    is_labelled = ~np.isnan(labels)
    unlabelled_ratio = counts[~is_labelled].sum() / max(
        counts[is_labelled].sum(), _SUFFICIENT_LABELS
    )
    counts = counts * np.where(
        is_labelled, max(unlabelled_ratio / _UNLABELLED_WEIGHT, 1), 1
    )
    posteriors = np.where(is_labelled, labels, sigmoid(4.0 * votes.sum(axis=1) - 5))
    for _ in range(_MAX_ITERATIONS):
        model = _m_step(votes, counts * np.stack([1 - posteriors, posteriors]))
        previous = posteriors
        posteriors = np.where(is_labelled, labels, model.posterior(votes))
        if counts @ np.abs(posteriors - previous) <= _TOLERANCE * counts.sum():
            break
    return model


def _m_step(votes: np.ndarray, expected_counts: np.ndarray) -> LabelModel:
    """Estimate the most likely model from each row's expected counts for labels 0 and 1."""
    lfs = np.arange(votes.shape[1])
    totals = expected_counts.sum(axis=1)
    p_ij = np.stack(
        [
            (
                (votes.T * counts) @ votes
                + _PRIOR_ROWS * np.where(np.eye(len(lfs)), rate, rate**2)
            )
            / (total + _PRIOR_ROWS)
            for counts, total, rate in zip(expected_counts, totals, _PRIOR_RATES)
        ]
    )
    p_i = np.diagonal(p_ij, axis1=1, axis2=2)[:, :, None]
    p_j = p_i.mT
    cells = [
        (p_ij, p_i * p_j),
        (p_i - p_ij, p_i * (1 - p_j)),
        (p_j - p_ij, (1 - p_i) * p_j),
        (1 - p_i - p_j + p_ij, (1 - p_i) * (1 - p_j)),
    ]
    mutual_info = sum(
        joint * np.log(np.maximum(joint, 1e-300) / indep) for joint, indep in cells
    )
    parents = _maximum_spanning_tree(np.tensordot(totals, mutual_info, 1))

    rate = p_i[:, lfs, 0]
    parent_rate = p_i[:, parents, 0]
    joint_rate = p_ij[:, lfs, parents]
    rates = np.stack(
        [(rate - joint_rate) / (1 - parent_rate), joint_rate / parent_rate], axis=2
    )
    rates[:, parents < 0] = p_i[:, parents < 0]
    return LabelModel((totals[1] + 0.1) / (totals.sum() + 1), parents, rates, p_ij)


def _maximum_spanning_tree(weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning tree rooted at 0, by Prim's algorithm."""
    parents = np.full(len(weights), -1)
    in_tree = np.arange(len(weights)) == 0
    while not in_tree.all():
        cut_weights = np.where(in_tree[:, None] & ~in_tree, weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents
