"""A generative model of noisy labelling function (LF) votes on a latent binary label.

LFs are not independent: two thresholds on the same word list agree far more often than chance.
Given the label, each LF may therefore depend on one parent, along the forest that explains most of
their correlation (Chow and Liu, 1968). The forest and its conditional probability tables are fitted
by expectation-maximization to the counts of the distinct vote patterns. See Ratner et al., "Data
Programming" (2016).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

CLEAN, ABSTAIN, TOXIC = 0, 1, 2
UNLABELLED = -1
SMOOTHING = 0.2
# Two LFs share an edge only if one explains this fraction of the other's entropy. With weaker
# edges, the most accurate LF could take the place of the latent label.
MIN_DEPENDENCE = 0.15


@dataclass(frozen=True)
class LabelModel:
    """Label model with conditional vote probabilities ``tables[lf, label, parent_vote, vote]``.

    An independent LF is its own parent. ``accuracies`` holds each LF's accuracy when it does not
    abstain, and ``correlations`` holds the pairwise mutual information given the label, in nats.
    """

    prior: np.ndarray
    parents: np.ndarray
    tables: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        counts: np.ndarray,
        labels: np.ndarray,
        iterations: int = 30,
    ) -> LabelModel:
        """Fit the model to vote patterns weighted by ``counts``. Known ``labels`` stay fixed."""
        toxic_probs = np.clip((votes == TOXIC).sum(axis=1) / 3, 0.01, 0.99)
        for _ in range(iterations):
            toxic_probs = np.where(labels == UNLABELLED, toxic_probs, labels)
            model = cls._most_likely(
                votes, np.stack([1 - toxic_probs, toxic_probs]) * counts
            )
            toxic_probs = model.posterior(votes)
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of votes."""
        lf_ids = np.arange(len(self.parents))
        log_ratios = np.log(self.tables[:, 1] / self.tables[:, 0])[
            lf_ids, votes[:, self.parents], votes
        ]
        return sigmoid(log_ratios.sum(axis=1) + np.log(self.prior[1] / self.prior[0]))

    @classmethod
    def _most_likely(cls, votes: np.ndarray, expected_counts: np.ndarray) -> LabelModel:
        """Run the M-step, given ``expected_counts[label]`` documents for each row of votes."""
        n_lfs = votes.shape[1]
        lf_ids = np.arange(n_lfs)
        one_hot = np.eye(3)[votes].reshape(len(votes), 3 * n_lfs)
        pair_counts = np.stack(
            [(one_hot.T * weights) @ one_hot for weights in expected_counts]
        )
        pair_counts = pair_counts.reshape(2, n_lfs, 3, n_lfs, 3).transpose(
            1, 3, 0, 2, 4
        )
        vote_counts = pair_counts[lf_ids, lf_ids].sum(axis=2)

        joint = pair_counts + 1e-9
        marginal_product = joint.sum(3, keepdims=True) * joint.sum(4, keepdims=True)
        pmi = np.log(joint * joint.sum((3, 4), keepdims=True) / marginal_product)
        mutual_info = (joint * pmi).sum(axis=(2, 3, 4)) / max(expected_counts.sum(), 1)
        parents = _maximum_spanning_forest(mutual_info)

        tables = pair_counts[parents, lf_ids]
        tables[parents == lf_ids] = vote_counts[parents == lf_ids][:, :, None]
        # Smooth with each LF's marginal vote distribution, so unseen cases favour neither label.
        marginal_probs = (vote_counts.sum(axis=1) + 1) / (expected_counts.sum() + 3)
        tables += SMOOTHING * marginal_probs[:, None, None]
        correct = vote_counts[:, 0, CLEAN] + vote_counts[:, 1, TOXIC]
        incorrect = vote_counts[:, 1, CLEAN] + vote_counts[:, 0, TOXIC]
        return cls(
            prior=(expected_counts.sum(axis=1) + [0.9, 0.1])
            / (expected_counts.sum() + 1),
            parents=parents,
            tables=tables / tables.sum(axis=3, keepdims=True),
            accuracies=(correct + 1) / (correct + incorrect + 2),
            correlations=mutual_info,
        )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def _maximum_spanning_forest(mutual_info: np.ndarray) -> np.ndarray:
    """Return each LF's parent in the maximum spanning forest of strongly dependent pairs."""
    entropy = mutual_info.diagonal()
    parents = np.arange(len(mutual_info))
    is_dependent = (
        mutual_info > MIN_DEPENDENCE * np.minimum.outer(entropy, entropy) + 1e-7
    )
    visited = parents == 0
    while not visited.all():
        frontier_weights = np.where(
            np.outer(visited, ~visited), mutual_info * is_dependent, -np.inf
        )
        parent, child = np.unravel_index(frontier_weights.argmax(), mutual_info.shape)
        parents[child], visited[child] = (
            parent if is_dependent[parent, child] else child
        ), True
    return parents
