"""A generative model of noisy labeling functions (Ratner et al., 2016), with learned correlations.

Each text has a latent class, and each labeling function (LF) fires with a probability conditioned
on that class and on one other LF. The dependencies form the tree that maximizes the LFs' mutual
information (Chow and Liu, 1968), so correlated LFs are not double-counted.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from emberfit.llm.logistic import sigmoid

_MAX_STEPS = 200
_TOLERANCE = 1e-7
# Prior firing rate of an LF for each class, and the weight of that prior as a pseudocount.
_PRIOR_RATES = np.array([[0.002], [0.05]])
_PRIOR_PSEUDOCOUNT = 2.0
# With few LFs, agreement is explained equally well by the class or by dependencies. A prior that
# votes are mostly correct, weighted by a pseudocount, resolves the ambiguity.
_PRIOR_ACCURACY = 0.7
_ANCHOR_PSEUDOCOUNT = 20.0
# Shrink towards independence unless a dependency is observed in more texts than this.
_INDEPENDENCE_PSEUDOCOUNT = 10.0


@dataclass(frozen=True)
class LabelModel:
    """Fitted parameters of the labeling functions.

    ``rates[c, v, p]`` is the probability that LF ``v`` fires on class ``c`` given that its parent,
    ``parents[v]``, has (1) or has not (0) fired; -1 means no parent. ``accuracies`` holds the
    probability of class 1 when an LF fires, and ``correlations`` the within-class vote correlations.
    """

    share: float
    parents: np.ndarray
    rates: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
    ) -> LabelModel:
        """Fit by expectation-maximization on distinct binary ``votes`` rows and their ``counts``.

        ``labels`` is NaN where the class is unknown; all rows may be unlabeled.
        """
        posteriors = initial_probs = 1 - (1 - _PRIOR_ACCURACY) ** votes.sum(axis=1)
        anchor_weight = _ANCHOR_PSEUDOCOUNT / (
            _ANCHOR_PSEUDOCOUNT + counts @ votes.any(axis=1)
        )
        for _ in range(_MAX_STEPS):
            soft_labels = np.where(
                np.isnan(labels),
                posteriors + anchor_weight * (initial_probs - posteriors),
                labels,
            )
            model = cls._from_masses(
                votes, counts * np.array([1 - soft_labels, soft_labels])
            )
            posteriors, prev_posteriors = model.posterior(votes), posteriors
            if np.abs(posteriors - prev_posteriors).max(initial=0) < _TOLERANCE:
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of class 1 for each row of votes."""
        parent_fired = votes[:, self.parents] * (self.parents >= 0)
        rates = self.rates[:, np.arange(len(self.parents)), parent_fired]
        log_lik_0, log_lik_1 = np.log(np.where(votes, rates, 1 - rates)).sum(axis=2)
        return sigmoid(log_lik_1 - log_lik_0 + np.log(self.share / (1 - self.share)))

    @classmethod
    def _from_masses(cls, votes: np.ndarray, class_counts: np.ndarray) -> LabelModel:
        """Estimate the model from the expected per-class count of each row of votes (M-step)."""
        totals = class_counts.sum(axis=1)[:, None]
        fire_counts = class_counts @ votes
        marginal_rates = (fire_counts + _PRIOR_PSEUDOCOUNT * _PRIOR_RATES) / (
            totals + _PRIOR_PSEUDOCOUNT
        )

        # Axes: class, whether LF v fired, whether LF w fired, v, w.
        indicators = np.array([1 - votes, votes], float)
        marginals = np.stack([1 - marginal_rates, marginal_rates], axis=1)
        observed = np.array(
            [
                [[(a.T * weights) @ b for b in indicators] for a in indicators]
                for weights in class_counts
            ]
        )
        independent_probs = np.einsum("cav,cbw->cabvw", marginals, marginals)
        joint_counts = observed + _PRIOR_PSEUDOCOUNT * independent_probs
        expected = independent_probs * joint_counts.sum(axis=(1, 2), keepdims=True)
        gains = (observed * np.log(joint_counts / expected)).sum(axis=(0, 1, 2))
        # Apply the BIC penalty for the two parameters that each dependency adds.
        parents = _spanning_forest(gains - np.log(totals.sum() + 2))

        smoothed_counts = (
            observed[:, 1]
            + _INDEPENDENCE_PSEUDOCOUNT * marginal_rates[:, None, :, None]
        )
        conditional_rates = smoothed_counts / (
            observed.sum(axis=1) + _INDEPENDENCE_PSEUDOCOUNT
        )
        conditional_rates = conditional_rates[
            :, :, np.arange(len(parents)), parents
        ].transpose(0, 2, 1)
        rates = np.where(
            (parents >= 0)[:, None], conditional_rates, marginal_rates[:, :, None]
        )

        class_prior = (totals[1, 0] + 0.5) / (totals.sum() + 2)
        firing_probs = marginal_rates * [[1 - class_prior], [class_prior]]
        covariances = (joint_counts - expected)[:, 1, 1].sum(axis=0)
        std_devs = np.sqrt(
            ((totals + _PRIOR_PSEUDOCOUNT) * marginal_rates * (1 - marginal_rates)).sum(
                axis=0
            )
        )
        correlations = covariances / np.outer(std_devs, std_devs)
        np.fill_diagonal(correlations, 1)
        return cls(
            float(class_prior),
            parents,
            rates,
            firing_probs[1] / firing_probs.sum(axis=0),
            correlations,
        )


def _spanning_forest(gains: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning forest (Prim's algorithm); -1 for roots."""
    parents = np.full(len(gains), -1)
    best_gains = np.zeros(len(gains))
    unvisited = np.ones(len(gains), bool)
    while unvisited.any():
        node = np.argmax(np.where(unvisited, best_gains, -1))
        unvisited[node] = False
        improved = unvisited & (gains[node] > best_gains)
        parents[improved], best_gains[improved] = node, gains[node, improved]
    return parents
