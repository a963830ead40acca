"""Binary conditional random fields (CRFs) on chains and trees.

The score of a labelling is the sum of `features @ weights` over the nodes labelled 1, plus a
transition potential for each node whose label differs from its parent's: `enter` for 0 to 1 and
`leave` for 1 to 0. A chain is a tree in which each node's parent is the previous node, so the
upward and downward passes of sum-product reduce to the backward and forward passes.

Inference is vectorised across examples, one depth level at a time.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

_MAX_STEPS = 300
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Forest:
    """Parent indices and features per node. Parents precede children; a root's parent is -1."""

    parents: np.ndarray
    features: np.ndarray

    @classmethod
    def side_by_side(cls, forests: Sequence["Forest"]) -> "Forest":
        """Concatenate one or more forests, offsetting their parent indices."""
        offsets = np.cumsum([0, *(len(forest.parents) for forest in forests)])
        parents = [
            np.where(forest.parents < 0, -1, forest.parents + offset)
            for forest, offset in zip(forests, offsets, strict=False)
        ]
        return cls(
            np.concatenate(parents), np.vstack([forest.features for forest in forests])
        )

    @cached_property
    def levels(self) -> list[np.ndarray]:
        """Node indices grouped by depth, excluding the roots."""
        depths = (self.parents >= 0).astype(np.int64)
        ancestors = self.parents
        while (has_ancestor := ancestors >= 0).any():
            depths = depths + np.where(has_ancestor, depths[ancestors], 0)
            ancestors = np.where(has_ancestor, ancestors[ancestors], -1)
        order = np.argsort(depths, kind="stable")
        return np.split(order, np.flatnonzero(np.diff(depths[order])) + 1)[1:]


@dataclass(frozen=True)
class RandomField:
    """A binary CRF with feature weights and two parent-to-child transition potentials."""

    weights: np.ndarray
    enter: float = 0.0
    leave: float = 0.0

    @classmethod
    def fit(cls, forest: Forest, labels: np.ndarray, penalty: float) -> "RandomField":
        """Maximise the log-likelihood minus `penalty / 2` times the parameters' squared L2 norm."""
        forest = Forest(forest.parents, forest.features.astype(np.float64))
        labels = labels.astype(np.float64)
        num_features = forest.features.shape[1]
        observed = _expected_statistics(forest, labels, labels, labels)

        def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
            log_partition, *beliefs = cls(params[:-2], *params[-2:])._sum_product(
                forest
            )
            loss = log_partition - params @ observed + penalty * (params @ params) / 2
            return (
                loss,
                _expected_statistics(forest, *beliefs) - observed + penalty * params,
            )

        hessian = np.diag(
            [*np.full(num_features, penalty), *np.full(2, penalty + len(labels) / 50)]
        )
        hessian[:num_features, :num_features] += (
            forest.features.T @ forest.features / 50
        )
        params = _minimise_bfgs(loss_and_gradient, np.linalg.inv(hessian))
        return cls(params[:-2], *params[-2:])

    def marginals(self, forest: Forest) -> np.ndarray:
        """Return the probability of label 1 at each node, given all features of its tree."""
        return self._sum_product(forest)[1]

    def _sum_product(
        self, forest: Forest
    ) -> tuple[float, np.ndarray, np.ndarray, np.ndarray]:
        """Return the log partition function, marginals, P(1 | parent=0) and P(1 | parent=1)."""
        parents = forest.parents
        is_root = forest.parents < 0
        logits = forest.features @ self.weights
        for level in reversed(forest.levels):
            level_logits = logits[level]
            message = np.logaddexp(self.leave, level_logits) - np.logaddexp(
                0, level_logits + self.enter
            )
            np.add.at(logits, parents[level], message)
        p_given_zero = _sigmoid(logits + self.enter)
        p_given_one = _sigmoid(logits - self.leave)
        marginals = _sigmoid(logits)
        for level in forest.levels:
            p_parent = marginals[parents[level]]
            marginals[level] = (
                p_parent * p_given_one[level] + (1 - p_parent) * p_given_zero[level]
            )
        log_partition = np.logaddexp(
            0, np.where(is_root, logits, logits + self.enter)
        ).sum()
        return log_partition, marginals, p_given_zero, p_given_one


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _expected_statistics(
    forest: Forest,
    marginals: np.ndarray,
    p_given_zero: np.ndarray,
    p_given_one: np.ndarray,
) -> np.ndarray:
    """Return the expected feature sums and expected counts of 0-to-1 and 1-to-0 transitions."""
    children = np.flatnonzero(forest.parents >= 0)
    p_parent = marginals[forest.parents[children]]
    transitions = (1 - p_parent) @ p_given_zero[children], p_parent @ (
        1 - p_given_one[children]
    )
    return np.append(marginals @ forest.features, transitions)


def _minimise_bfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], inv_hessian: np.ndarray
) -> np.ndarray:
    """Minimise a strictly convex function with BFGS, given an initial inverse Hessian estimate."""
    params = np.zeros(len(inv_hessian))
    loss, grad = objective(params)
    for _ in range(_MAX_STEPS):
        step = -inv_hessian @ grad
        if -(step @ grad) <= _TOLERANCE * max(1.0, loss):
            break
        while (trial := objective(params + step))[0] > loss + 1e-4 * (step @ grad):
            step /= 2
        grad_diff = trial[1] - grad
        if step @ grad_diff <= 0:
            break
        projection = np.eye(len(params)) - np.outer(step, grad_diff) / (
            step @ grad_diff
        )
        inv_hessian = projection @ inv_hessian @ projection.T + np.outer(step, step) / (
            step @ grad_diff
        )
        params, (loss, grad) = params + step, trial
    return params
