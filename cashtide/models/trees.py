"""Decision trees with vectorized prediction and SHAP values for a batch of rows within a task.

A batch is a matrix with one column per feature, where NaN represents a missing value.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Tree:
    """A regression tree stored as parallel lists: five indexed by split and two by leaf.

    A child ``c >= 0`` refers to split ``c``, and a negative child to leaf ``~c``. Values at or
    below the threshold go left; missing values go left if ``missing_left`` is set. ``leaf_count``
    is the number of training rows that reached each leaf.
    """

    split_feature: list[int]
    threshold: list[float]
    missing_left: list[bool]
    left_child: list[int]
    right_child: list[int]
    leaf_value: list[float]
    leaf_count: list[int]

    @property
    def root(self) -> int:
        """The root node: the first split, or the only leaf if the tree has no splits."""
        return 0 if self.split_feature else ~0

    def goes_left(self, split_index: int, values: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the feature values routed to the split's left child."""
        if self.missing_left[split_index]:
            return ~(values > self.threshold[split_index])
        return values <= self.threshold[split_index]

    def predict(self, batch: np.ndarray) -> np.ndarray:
        """Return the value of the leaf that each row reaches."""
        predictions = np.empty(len(batch))
        stack = [(self.root, np.arange(len(batch)))]
        while stack:
            node, row_indices = stack.pop()
            if node < 0:
                predictions[row_indices] = self.leaf_value[~node]
            elif len(row_indices):
                left_mask = self.goes_left(
                    node, batch[:, self.split_feature[node]][row_indices]
                )
                stack.append((self.left_child[node], row_indices.compress(left_mask)))
                stack.append((self.right_child[node], row_indices.compress(~left_mask)))
        return predictions

    def rows_beneath(self, node: int) -> int:
        """Return the number of training rows that reached a node."""
        if node < 0:
            return self.leaf_count[~node]
        return self.rows_beneath(self.left_child[node]) + self.rows_beneath(
            self.right_child[node]
        )

    def leaf_conditions(
        self, batch: np.ndarray, node: int, path: dict[int, tuple[float, np.ndarray]]
    ) -> Iterator[tuple[float, dict[int, tuple[float, np.ndarray]]]]:
        """Yield the value and decision path of each leaf under a node.

        The path maps each split feature to the fraction of training rows and the mask of batch
        rows that satisfy its conditions.
        """
        if node < 0:
            yield self.leaf_value[~node], path
            return
        feature = self.split_feature[node]
        fraction, path_mask = path.get(feature, (1.0, True))
        left_mask = self.goes_left(node, batch[:, feature])
        for child, child_mask in (
            (self.left_child[node], left_mask),
            (self.right_child[node], ~left_mask),
        ):
            condition = (
                fraction * self.rows_beneath(child) / self.rows_beneath(node),
                path_mask & child_mask,
            )
            yield from self.leaf_conditions(batch, child, path | {feature: condition})


@dataclass(frozen=True)
class Ensemble:
    """An additive tree ensemble. ``level`` is the quantile it predicts, if known."""

    trees: list[Tree]
    level: float | None = None

    def predict(self, batch: np.ndarray) -> np.ndarray:
        """Return the sum of the tree predictions for each row."""
        return sum((tree.predict(batch) for tree in self.trees), np.zeros(len(batch)))

    def staged_predictions(self, batch: np.ndarray) -> np.ndarray:
        """Return each row's cumulative predictions, with one column per tree."""
        tree_predictions = np.reshape(
            [tree.predict(batch) for tree in self.trees], (-1, len(batch))
        )
        return tree_predictions.cumsum(axis=0).T

    @property
    def expected_value(self) -> float:
        """The baseline prediction: the sum of each tree's mean output on its training rows."""
        return float(
            sum(np.average(t.leaf_value, weights=t.leaf_count) for t in self.trees)
        )

    def shapley_values(self, batch: np.ndarray) -> np.ndarray:
        """Compute exact SHAP values for each row and feature, relative to the expected value.

        A leaf's weight is a product with one factor per feature on its path: an indicator that the
        row satisfies the conditions if the feature is in the coalition, otherwise the fraction of
        training rows that do. The Shapley value is then the integral of a polynomial over the
        inclusion probability of the other features (Owen, 1972), which Gauss-Legendre quadrature
        evaluates exactly without enumerating subsets.
        """
        contributions = np.zeros(batch.shape[::-1])
        for tree in self.trees:
            for leaf_value, path in tree.leaf_conditions(batch, tree.root, {}):
                if not path:
                    continue
                cover_fractions = np.array([fraction for fraction, _ in path.values()])[
                    :, None
                ]
                deltas = np.array([mask for _, mask in path.values()]) - cover_fractions
                integrals = np.zeros_like(deltas)
                for point, weight in zip(
                    *np.polynomial.legendre.leggauss((len(path) + 1) // 2)
                ):
                    factors = cover_fractions + deltas * (point + 1) / 2
                    integrals += weight / 2 * factors.prod(axis=0) / factors
                contributions[list(path)] += leaf_value * deltas * integrals
        return contributions.T
