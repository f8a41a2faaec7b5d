"""Check long-run Markov chain metrics against hand-computed values and sums of matrix powers."""

import numpy as np
import pytest
from pytest import approx

from foliomill.models.markov import MarkovChain
from foliomill.plans.inputs import InputTables
from foliomill.plans.lifecycle.archetypes import markov_long_run
from foliomill.sources.tables import STATES
from tests.rows import make_df, make_label_history


def long_run(spark, *transition_rows: list[float]) -> dict[str, tuple]:
    """Map each starting archetype to ``p_high_value, p_churn, months_to_churn, months_high_value``."""
    return {
        row[0]: row[1:]
        for row in MarkovChain(np.array(transition_rows)).long_run(spark).collect()
    }


def test_archetype_without_observed_transitions_is_absorbing(spark):
    labels = make_label_history("a", "casual", "casual", "active") + make_label_history(
        "b", "casual", "churned", None
    )
    chain = MarkovChain.fit(make_df(spark, STATES, labels))
    assert chain.probabilities == approx(
        np.array([[1 / 3, 1 / 3, 0, 1 / 3], *np.eye(4)[1:]])
    )


def test_long_run_when_all_users_eventually_churn(spark):
    transient_rows = [0.5, 0.25, 0, 0.25], [0, 0.8, 0.1, 0.1], [0, 0, 0.9, 0.1]
    result = long_run(spark, *transient_rows, [1, 0, 0, 0])
    assert result["high_value"] == approx((1, 1, 10, 10))
    assert result["active"] == approx((0.5, 1, 10, 5))
    assert result["casual"] == approx((0.25, 1, 7, 2.5))


def test_infinite_expected_times_are_null(spark):
    result = long_run(
        spark, [0.5, 0, 0, 0.5], [0, 0, 0.3, 0.7], [0, 0, 1, 0], [0, 0, 0, 1]
    )
    assert result["casual"] == approx((0, 1, 2, 0))
    assert result["active"] == approx((0.3, 0.7, None, None))
    assert result["high_value"] == approx((1, 0, None, None))


def test_months_high_value_can_be_finite_without_churn(spark):
    result = long_run(
        spark, [1, 0, 0, 0], [0, 0, 1, 0], [0.25, 0.25, 0.5, 0], [0, 0, 0, 1]
    )
    assert result["casual"] == approx((0, 0, None, 0))
    assert result["active"] == approx((1, 0, None, 4))


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_long_run_matches_sum_of_matrix_powers(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    transient_matrix = MarkovChain.fit(
        InputTables(spark, data_dir).states()
    ).probabilities[:3, :3]
    visits = sum(
        np.linalg.matrix_power(transient_matrix, months) for months in range(8_000)
    )
    for state, row in enumerate(markov_long_run(spark, data_dir).collect()):
        expected = (
            visits[state, 2] / visits[2, 2],
            1,
            visits[state].sum(),
            visits[state, 2],
        )
        assert row[1:] == approx(expected, abs=1e-9)
