"""Tests for Shapley values of random trees against a brute-force mean over feature permutations."""

from itertools import count, permutations
from random import Random

import numpy as np
import pytest
from pyspark.sql import Row

from foliomill.models.shapley import Tree

N_FEATURES = 4


def make_random_tree(rng: Random, depth: int) -> dict[int, Row]:
    nodes, ids = {}, count()

    def build_subtree(remaining_depth: int) -> int:
        node_id = next(ids)
        if remaining_depth == 0 or (remaining_depth < depth and rng.random() < 0.15):
            nodes[node_id] = Row(
                value=rng.gauss(0, 1), rows=rng.randint(1, 50), left=-1
            )
            return node_id
        left = build_subtree(remaining_depth - 1)
        right = build_subtree(remaining_depth - 1)
        nodes[node_id] = Row(
            rows=nodes[left].rows + nodes[right].rows,
            feature=rng.randrange(N_FEATURES),
            threshold=float(rng.randrange(20)),
            left=left,
            right=right,
        )
        return node_id

    build_subtree(depth)
    return nodes


def expected_output(
    nodes: dict[int, Row], node: Row, row: np.ndarray, coalition: tuple
) -> float:
    if node.left < 0:
        return node.value
    left, right = nodes[node.left], nodes[node.right]
    if node.feature in coalition:
        child = left if row[node.feature] <= node.threshold else right
        return expected_output(nodes, child, row, coalition)
    return sum(
        c.rows / node.rows * expected_output(nodes, c, row, coalition)
        for c in (left, right)
    )


@pytest.mark.parametrize("depth", [0, 1, 2, 5, 8])
def test_shapley_values_equal_mean_marginal_contribution(depth):
    nodes = make_random_tree(Random(depth), depth)
    rows = (
        np.random.default_rng(depth).integers(20, size=(12, N_FEATURES)).astype(float)
    )
    rows[-1] = rows[0]
    orderings = list(permutations(range(N_FEATURES)))
    expected = np.zeros(rows.shape)
    for row, contributions in zip(rows, expected):
        for ordering in orderings:
            coalitions = [ordering[:n] for n in range(N_FEATURES + 1)]
            outputs = [
                expected_output(nodes, nodes[0], row, coalition)
                for coalition in coalitions
            ]
            contributions[list(ordering)] += np.diff(outputs) / len(orderings)

    tree = Tree.from_nodes(nodes, weight=0.5)
    np.testing.assert_allclose(tree.contributions(rows), 0.5 * expected, atol=1e-12)
    assert tree.expected_value == pytest.approx(
        0.5 * expected_output(nodes, nodes[0], rows[0], ())
    )
