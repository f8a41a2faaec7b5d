"""Exact Shapley values for regression trees, vectorised over batches of rows.

The value of a feature subset is the tree's expected output when only those features are known.
Splits on other features are weighted by the fraction of training rows in each branch (Lundberg
et al., "Consistent Individualized Feature Attribution for Tree Ensembles", 2018).
"""

import sys
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, Row
from pyspark.sql.functions import arrow_udf

# Tasks run code from this module. Pickle it by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# An always-true condition: (lower bound, upper bound, fraction of training rows).
_UNCONSTRAINED = (-np.inf, np.inf, 1.0)
_SPLITS_PER_KEY = 32


@dataclass(frozen=True)
class Tree:
    """A tree stored as leaf paths, with one ``low < x <= high`` condition per feature on a path.

    All arrays except ``values`` are 2-D, with one row per leaf. Shorter paths are padded with
    always-true conditions, which contribute nothing and do not affect other contributions.
    """

    values: np.ndarray
    features: np.ndarray
    low: np.ndarray
    high: np.ndarray
    shares: np.ndarray
    splits: list[tuple[int, float]]

    @classmethod
    def from_nodes(cls, nodes: Mapping[int, Row], weight: float) -> "Tree":
        """Build from nodes with ``value, rows, feature, threshold, left, right``; the root is 0."""
        leaves = list(_iter_leaf_paths(nodes, nodes[0], {}))
        n_conditions = max(1, *(len(path) for _, path in leaves))
        conditions = np.array(
            [
                [(feature, *condition) for feature, condition in path.items()]
                + [(0, *_UNCONSTRAINED)] * (n_conditions - len(path))
                for _, path in leaves
            ]
        )
        features, low, high, shares = conditions.transpose(2, 0, 1)
        splits = sorted(
            {(n.feature, n.threshold) for n in nodes.values() if n.left >= 0}
        )
        values = weight * np.array([value for value, _ in leaves])
        return cls(values, features.astype(int), low, high, shares, splits)

    @property
    def expected_value(self) -> float:
        return float(self.values @ self.shares.prod(axis=1))

    def contributions(self, rows: np.ndarray) -> np.ndarray:
        """Return Shapley values with the same shape as ``rows``.

        Rows with the same outcome at every split are deduplicated and computed once.
        """
        group_ids = np.zeros(len(rows), dtype=np.int64)
        unique_indices = slice(1)
        for start in range(0, len(self.splits), _SPLITS_PER_KEY):
            for feature, threshold in self.splits[start : start + _SPLITS_PER_KEY]:
                group_ids = 2 * group_ids + (rows[:, feature] <= threshold)
            _, unique_indices, group_ids = np.unique(
                group_ids, return_index=True, return_inverse=True
            )

        n_leaves, n_conditions = self.features.shape
        feature_values = rows[unique_indices][:, self.features]
        bitmasks = ((self.low < feature_values) & (feature_values <= self.high)) @ (
            1 << np.arange(n_conditions)
        )
        contribs = self._credits()[np.arange(n_leaves), bitmasks].reshape(
            -1, n_leaves * n_conditions
        )
        return (contribs @ np.eye(rows.shape[1])[self.features.ravel()])[group_ids]

    def _credits(self) -> np.ndarray:
        """Return each condition's contribution, indexed by leaf and bitmask of satisfied conditions.

        The Shapley weights are integrals of polynomials over [0, 1], so Gauss-Legendre quadrature
        with a few points gives the exact sum over all subsets.
        """
        n_conditions = self.features.shape[1]
        satisfied = (np.arange(2**n_conditions)[:, None] >> np.arange(n_conditions)) & 1
        shares = self.shares[:, None, :]
        integrals = np.zeros((len(self.values), *satisfied.shape))
        for point, weight in zip(
            *np.polynomial.legendre.leggauss((n_conditions + 1) // 2)
        ):
            factors = shares + (satisfied - shares) * (point + 1) / 2
            integrals += weight / 2 * factors.prod(axis=2, keepdims=True) / factors
        return integrals * (satisfied - shares) * self.values[:, None, None]


def compute_shapley_values(
    trees: Sequence[Tree], predictors: Column, n_features: int
) -> Column:
    """Return an ensemble's Shapley values for an array column of ``n_features`` predictors."""

    @arrow_udf("array<double>")
    def explain(batch: pa.Array) -> pa.Array:
        rows = np.asfortranarray(batch.flatten().to_numpy().reshape(-1, n_features))
        shapley_values = sum(tree.contributions(rows) for tree in trees)
        return pa.ListArray.from_arrays(
            np.arange(len(rows) + 1) * n_features, shapley_values.ravel()
        )

    return explain(predictors)


def _iter_leaf_paths(
    nodes: Mapping[int, Row], node: Row, path: dict
) -> Iterator[tuple[float, dict]]:
    if node.left < 0:
        yield node.value, path
        return
    low, high, share = path.get(node.feature, _UNCONSTRAINED)
    branches = {
        node.left: (low, min(high, node.threshold)),
        node.right: (max(low, node.threshold), high),
    }
    for child_id, bounds in branches.items():
        child = nodes[child_id]
        condition = (*bounds, share * child.rows / node.rows)
        yield from _iter_leaf_paths(nodes, child, path | {node.feature: condition})
