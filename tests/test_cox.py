"""Tests for the Cox model against a reference partial likelihood computed per event."""

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from foliomill.models.cox import COVARIATES, CoxModel
from foliomill.plans.modeling.outlook import cox_churn_model, cox_churn_scores
from tests.compare import as_pandas, run_reference_sql
from tests.rows import month, make_label_history, snapshot, write_tables


def month_number(months: pd.Series) -> pd.Series:
    return months.map(lambda day: 12 * day.year + day.month)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_coefficients_maximise_likelihood_and_scores_match_reference(
    spark, request, tmp_path, tables
):
    data_dir = request.getfixturevalue(tables)
    query_names = ("portfolio_features", "behavioral_features", "churn_durations")
    portfolio, behavior, durations = (
        as_pandas(run_reference_sql(name, data_dir)) for name in query_names
    )
    rows = (
        portfolio.merge(behavior)
        .merge(durations)
        .assign(log_aum=lambda x: np.log1p(x.avg_aum))
    )
    time = (month_number(rows.month) - month_number(rows.entry_month) + 1).to_numpy()
    observed = (time >= 1) & (time <= rows.duration_months).to_numpy()
    event = observed & (rows.churned & (time == rows.duration_months)).to_numpy()
    x = rows[list(COVARIATES)].to_numpy()
    z = (x - x[observed].mean(axis=0)) / x[observed].std(axis=0)

    def penalized_log_likelihood(beta):
        score = z @ beta
        log_risk_sums = [
            np.log(np.exp(score[observed & (time == t)]).sum()) for t in time[event]
        ]
        return score[event].sum() - sum(log_risk_sums) - beta @ beta / 2

    fitted = as_pandas(cox_churn_model(spark, data_dir, str(tmp_path)))
    beta = fitted.coefficient.to_numpy()
    assert set(zip(fitted.n_observations, fitted.n_events)) == {
        (observed.sum(), event.sum())
    }
    assert fitted.hazard_ratio.to_numpy() == approx(np.exp(beta))
    gradient = [
        (penalized_log_likelihood(beta + h) - penalized_log_likelihood(beta - h)) / 2e-5
        for h in 1e-5 * np.eye(5)
    ]
    assert gradient == approx([0] * 5, abs=1e-7)
    assert CoxModel.load(spark, str(tmp_path / "survival")).coefficients == list(beta)

    risk_sets = [observed & (time == t) for t in range(1, time[observed].max() + 1)]
    hazards = [
        event[mask].sum() / np.exp(z[mask] @ beta).sum() if mask.any() else 0
        for mask in risk_sets
    ]
    baseline_hazard = dict(enumerate(hazards, start=1))
    mean_hazard = np.mean(hazards)
    censored = rows.assign(score=z @ beta)[~rows.churned]
    latest = censored.sort_values("month").groupby("user_id").tail(1)
    scores = as_pandas(cox_churn_scores(spark, data_dir))
    assert len(scores) == len(latest) == len(scores.merge(latest))
    for user in scores.merge(latest).itertuples():
        cumulative_hazards = np.cumsum(
            [
                baseline_hazard.get(user.duration_months + k, mean_hazard)
                for k in (1, 2, 3)
            ]
        )
        with np.errstate(over="ignore"):
            relative_hazard = np.exp(user.score)
        assert user.relative_hazard == approx(relative_hazard, rel=1e-9)
        risks = [
            1 - np.exp(-relative_hazard * hazard) if hazard else 0
            for hazard in cumulative_hazards[::2]
        ]
        assert [user.risk_30, user.risk_90] == approx(risks, abs=1e-12)


def test_churn_risk_is_zero_without_events(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        portfolio_snapshots=[snapshot("a", month(n), 10.0**n) for n in range(3)],
        user_states=make_label_history("a", *["casual"] * 3),
    )
    assert {row[1:] for row in cox_churn_model(spark, data_dir).collect()} == {
        (0.0, 1.0, 2, 0)
    }
    assert cox_churn_scores(spark, data_dir).collect() == [
        ("a", month(2), 1.0, 0.0, 0.0)
    ]
