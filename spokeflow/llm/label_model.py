"""A generative label model that turns labelling function (LF) votes into probabilistic labels.

Each LF's firing probability is conditioned on the text's latent class and on one parent LF. The
parents form the tree with maximum mutual information (Chow and Liu, 1968), so correlated LFs are
not double-counted. Expectation-maximisation learns the probabilities and the tree from vote pattern
counts alone; a few ground-truth labels, if available, anchor the classes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_MAX_ITERATIONS = 100
_TOLERANCE = 1e-6
# Pseudocounts that smooth rare cases. Rows are classes; columns are (not fired, fired).
_SMOOTHING = np.array([[1.0, 0.05], [1.0, 0.25]])


def unpack_votes(patterns: np.ndarray, num_lfs: int) -> np.ndarray:
    """Unpack the lowest ``num_lfs`` bits of each bitmask into a row of votes."""
    return np.asarray(patterns, np.int64)[:, None] >> np.arange(num_lfs) & 1


def _count_vote_pairs(votes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return weighted co-occurrence counts indexed by [class, LF i, vote i, LF j, vote j]."""
    num_lfs = votes.shape[1]
    one_hot = np.stack([1 - votes, votes], axis=2).reshape(len(votes), 2 * num_lfs)
    counts = [one_hot.T * class_weights @ one_hot for class_weights in weights.T]
    return np.reshape(counts, (2, num_lfs, 2, num_lfs, 2))


def _build_chow_liu_tree(pair_counts: np.ndarray) -> np.ndarray:
    """Return each LF's parent in the maximum spanning tree of mutual information given class."""
    joint = pair_counts + 1e-12
    totals = joint.sum(axis=(2, 4), keepdims=True)
    independent = (
        joint.sum(axis=4, keepdims=True) * joint.sum(axis=2, keepdims=True) / totals
    )
    mutual_info = (joint * np.log(joint / independent)).sum(axis=(0, 2, 4))
    parents = np.zeros(len(mutual_info), int)
    in_tree = np.arange(len(mutual_info)) == 0
    while not in_tree.all():
        cut_weights = np.where(in_tree[:, None] & ~in_tree, mutual_info, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents


@dataclass(frozen=True)
class LabelModel:
    """A fitted label model with tree-structured dependencies between LFs.

    ``chances`` holds conditional probabilities indexed by [class, LF, parent's vote, own vote].
    LF 0 is the root and has no parent.
    """

    class_shares: np.ndarray
    parents: np.ndarray
    chances: np.ndarray
    accuracies: np.ndarray

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        unlabelled_counts: np.ndarray,
        labelled_counts: np.ndarray,
    ) -> LabelModel:
        """Fit the model to the distinct patterns in ``votes``, given the text counts for each.

        ``unlabelled_counts`` has one count per pattern, and ``labelled_counts`` one per pattern and
        class. Patterns without labels are initialised as positive if they have multiple votes. If
        there are no labels at all to correct that guess, the threshold is instead half the 95th
        percentile of the vote count among texts with at least one vote.
        """
        vote_counts, vote_threshold = votes.sum(axis=1), 1
        flagged_counts = unlabelled_counts * (vote_counts > 0)
        if flagged_counts.any() and not labelled_counts.any():
            vote_threshold = (
                np.quantile(
                    vote_counts, 0.95, weights=flagged_counts, method="inverted_cdf"
                )
                / 2
            )
        positive_probs = (labelled_counts[:, 1] + (vote_counts > vote_threshold)) / (
            labelled_counts.sum(axis=1) + 1
        )
        for _ in range(_MAX_ITERATIONS):
            expected_counts = unlabelled_counts[:, None] * np.column_stack(
                [1 - positive_probs, positive_probs]
            )
            model = cls._most_likely(votes, labelled_counts + expected_counts)
            prev_probs = positive_probs
            positive_probs = model.posterior(votes)
            if np.abs(positive_probs - prev_probs).max(initial=0) < _TOLERANCE:
                break
        return model

    @classmethod
    def _most_likely(cls, votes: np.ndarray, weights: np.ndarray) -> LabelModel:
        pair_counts = _count_vote_pairs(votes, weights)
        lf_indices = np.arange(votes.shape[1])
        parents = _build_chow_liu_tree(pair_counts)
        counts = pair_counts[:, parents, :, lf_indices, :].swapaxes(0, 1)
        counts[:, 0] = counts[:, 0].sum(axis=1, keepdims=True)
        counts += _SMOOTHING[:, None, None, :]
        class_counts = weights.sum(axis=0) + _SMOOTHING[0]
        correct_counts = (
            pair_counts[0, lf_indices, 0, lf_indices, 0]
            + pair_counts[1, lf_indices, 1, lf_indices, 1]
        )
        conditional_probs = counts / counts.sum(axis=3, keepdims=True)
        return cls(
            class_counts / class_counts.sum(),
            parents,
            conditional_probs,
            correct_counts / class_counts.sum(),
        )

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the positive class for each row of votes."""
        log_negative, log_positive = self._log_joint(votes)
        return np.exp(log_positive - np.logaddexp(log_negative, log_positive))

    def _log_joint(self, votes: np.ndarray) -> np.ndarray:
        vote_probs = self.chances[
            :, np.arange(votes.shape[1]), votes[:, self.parents], votes
        ]
        return np.log(vote_probs).sum(axis=2) + np.log(self.class_shares)[:, None]
