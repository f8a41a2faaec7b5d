"""Check lifecycle, survival and monitoring reports against hand-computed values."""

from datetime import date
from math import log, sqrt

import pytest
from pytest import approx

from foliomill.domain import PREDICTORS
from foliomill.operators import experiments, monitoring
from foliomill.operators.portfolio import drawdown_episodes
from foliomill.plans.lifecycle import archetypes, retention, value
from foliomill.plans.quality import checks
from foliomill.sources.scratch import create_small_df
from foliomill.sources.tables import SNAPSHOTS
from tests.rows import days, make_df, month, make_label_history, snapshot, write_tables

C = "casual"
A = "active"
H = "high_value"
X = "churned"
PREDICTOR_SCHEMA = ", ".join(f"{name} double" for name in PREDICTORS)


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    """Return a function that runs a job on five users and keys rows by the first ``n_keys`` columns.

    a  casual, churned                  churns after 1 month     opening AUM 100
    b  casual, casual, churned          churns after 2           opening AUM 300
    c  casual, active, high_value       censored after 2         opening AUM 200
    d  active, churned, churned         churns after 1           opening AUM 300
    e  active, active, active, active   censored after 3         opening AUM 400
    """
    active_cohort = make_label_history("d", A, X, X) + make_label_history(
        "e", A, A, A, A
    )
    labels = (
        make_label_history("a", C, X)
        + make_label_history("b", C, C, X)
        + make_label_history("c", C, A, H)
    )
    labels += [row | {"initial_archetype": A} for row in active_cohort]
    opening_balances = zip("abcde", (100.0, 300.0, 200.0, 300.0, 400.0))
    snapshots = [snapshot(user, month(0), aum) for user, aum in opening_balances] + [
        snapshot("a", date(2022, 1, 2), 50.0, num_trades_today=2, realized_pnl=5.0),
        snapshot("b", date(2022, 1, 5), 330.0, margin_used=1.0, num_positions=9),
    ]
    data_dir = tmp_path_factory.mktemp("by-hand")
    write_tables(data_dir, user_states=labels, portfolio_snapshots=snapshots)

    def run_job(job, n_keys: int = 1) -> dict:
        rows = job(spark, str(data_dir)).collect()
        return {row[0] if n_keys == 1 else row[:n_keys]: row[n_keys:] for row in rows}

    return run_job


def test_archetype_prevalence(report):
    assert report(archetypes.archetype_prevalence) == {C: (3, 0.6), A: (2, 0.4)}


def test_transition_matrix(report):
    transitions = report(archetypes.transition_matrix, 2)
    assert [transitions[C, to_state] for to_state in (C, A, H, X)] == [
        (1, 0.25),
        (1, 0.25),
        (0, 0),
        (2, 0.5),
    ]
    assert [transitions[A, to_state] for to_state in (C, A, H, X)] == [
        (0, 0),
        (3, 0.6),
        (1, 0.2),
        (1, 0.2),
    ]
    assert (transitions[H, H], transitions[X, X]) == ((0, None), (1, 1))


def test_absorbing_states(report):
    expected = {C: (4, 3, False), A: (5, 2, False), X: (1, 0, True)}
    assert report(archetypes.absorbing_states) == expected


def test_archetype_profile(report):
    # The two returns are -0.5 and 0.1. One of the five days has a realized profit, 10% of its AUM.
    expected = (5, 3, 50, 330, 4, 9, 0.2, 0.2, 0.1, -0.2, 0.6 / sqrt(2), 0.1 / sqrt(5))
    assert report(archetypes.archetype_profile)[C] == approx(expected)


def test_aum_decay_share(report):
    assert report(archetypes.aum_decay_share) == {C: (3, 1, 1 / 3), A: (2, 0, 0)}


def test_panel_completeness(report):
    assert report(checks.panel_completeness) == {7: (5, 5, 1, 3)}


def test_kaplan_meier(report):
    curve = report(retention.kaplan_meier_churn, 2)
    assert curve["all", 1] == approx((5, 2, 0, 0.6, 0.6 * sqrt(2 / 15)))
    assert curve["all", 2] == approx((3, 1, 1, 0.4, 0.4 * sqrt(2 / 15 + 1 / 6)))
    assert curve["all", 3][:4] == approx((1, 0, 1, 0.4))
    assert curve[C, 2][3] == approx(1 / 3)


def test_churn_risk_beyond_longest_observed_duration(report):
    # The casual cohort has two churn events in five user-months; the active cohort has one in four.
    assert report(retention.churn_risk_30_90) == {
        "c": (C, 2, approx(0.4), approx(1 - 0.6**3)),
        "e": (A, 3, approx(0.25), approx(1 - 0.75**3)),
    }


def test_log_rank(report):
    expected_events = 2 * 2 / 5 + 1 / 3
    variance = 2 * (2 / 5) * (3 / 5) * 3 / 4 + (1 / 3) * (2 / 3)
    expected_stats = (
        1,
        expected_events,
        variance,
        (1 - expected_events) ** 2 / variance,
    )
    assert report(retention.churn_log_rank, 2) == {(A, C): approx(expected_stats)}


def test_competing_risks(report):
    incidence = report(retention.high_value_incidence, 2)
    assert incidence[C, 1] == approx((3, 0, 1, 0, 1 / 3))
    assert incidence[C, 2] == approx((2, 1, 1, 1 / 3, 2 / 3))


def test_concordance(report):
    # Comparable pairs: a and d each with b, c and e, and b with c and e. The earlier churner has
    # the higher AUM only in (d, c) and (b, c).
    scores = report(retention.churn_concordance)
    assert (scores["avg_aum"], scores["cash_drag"]) == ((8, 0.25), (8, 0.5))


def test_transition_backtest(report):
    metrics_by_month = report(archetypes.transition_backtest)
    assert metrics_by_month[month(1)] == approx((5, 0.4, log(4), 0.75))
    # Four earlier transitions from active give smoothed probabilities of 3/8, 1/8, 2/8 and 2/8.
    # User e makes the transition with probability 3/8.
    assert metrics_by_month[month(3)] == approx(
        (1, 1, -log(3 / 8), (25 + 1 + 4 + 4) / 64)
    )


def test_markov_ltv(report):
    # An active user stays active with probability 0.6, and no high-value month has any AUM.
    expected_ltv_12m = sum(400 * 0.6**m * 0.0025 / 12 / 1.005**m for m in range(1, 13))
    assert report(value.markov_ltv)["e"][1:4] == (A, 400, approx(expected_ltv_12m))


def test_drawdown_episodes(spark):
    dates = days(month(0), 7)
    balances = (100.0, 80.0, 60.0, 60.0, 100.0, 120.0, 90.0)
    rows = [
        snapshot("a", day, aum, num_trades_today=2) for day, aum in zip(dates, balances)
    ]
    assert sorted(drawdown_episodes(make_df(spark, SNAPSHOTS, rows)).collect()) == [
        ("a", dates[0], 100, dates[2], 60, 0.4, dates[4], 3, 6),
        ("a", dates[5], 120, dates[6], 90, 0.25, None, 1, 2),
    ]


def test_covariate_balance(spark):
    arms = {"control": (1.0, 3.0), "call": (2.0, 6.0, 10.0)}
    rows = [
        (arm, *[x] * len(PREDICTORS)) for arm, values in arms.items() for x in values
    ]
    examples_df = create_small_df(
        spark, rows, f"intervention_type string, {PREDICTOR_SCHEMA}"
    )
    balance_df = experiments.compute_covariate_balance(examples_df).filter(
        "feature = 'hhi'"
    )
    assert balance_df.collect() == [
        ("call", "hhi", 3, 2, approx((6 - 2) / sqrt((16 + 2) / 2)))
    ]


def test_feature_drift(spark):
    # Each of the ten baseline values has its own bin. In month 2, all the mass is in the last bin.
    rows = [(month(n), float(x)) for n in (0, 1) for x in range(10)] + [
        (month(2), 99.0)
    ]
    features_df = create_small_df(spark, rows, "month date, hhi double")
    expected_psi = 0.9 * log(10) + 9 * (1e-4 - 0.1) * log(1e-3)
    assert sorted(
        monitoring.feature_drift(features_df, month(1), ["hhi"]).collect()
    ) == [
        ("hhi", month(1), 10, 0),
        ("hhi", month(2), 1, approx(expected_psi)),
    ]
