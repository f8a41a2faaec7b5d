"""Tests for revenue forecasts, feature attributions and uplift. Small ensembles keep training fast."""

from dataclasses import replace
from functools import partial

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from foliomill.domain import PREDICTORS, BoostingConfig
from foliomill.models import uplift
from foliomill.models.revenue import RevenueModel
from foliomill.operators.experiments import build_gain_table
from foliomill.plans.inputs import InputTables
from foliomill.plans.modeling import forecasts, outreach
from foliomill.session import run_concurrently
from foliomill.sources.scratch import create_small_df
from tests.compare import as_pandas, assert_same_rows, run_reference_sql
from tests.rows import month, snapshot, get_file_mtimes, write_tables

SMALL_BOOSTING_TERMS = BoostingConfig(trees=12, learning_rate=0.2)


@pytest.fixture(scope="module")
def results(spark, larger_dir) -> dict:
    """Run the forecast and uplift jobs on the larger dataset and return their results keyed by job."""
    jobs = [
        forecasts.boosted_ltv_forecast,
        forecasts.ltv_forecast_errors,
        outreach.uplift_t_learner,
        outreach.uplift_gain_table,
    ]
    tables = run_concurrently(
        spark,
        [
            partial(job, spark, larger_dir, boosting=SMALL_BOOSTING_TERMS)
            for job in jobs
        ],
    )
    return dict(zip(jobs, map(as_pandas, tables)))


@pytest.fixture
def forecast(results) -> pd.DataFrame:
    return results[forecasts.boosted_ltv_forecast]


@pytest.mark.parametrize("horizon", [12, 24])
def test_forecasts_beat_mean_baseline_on_holdout_users(forecast, horizon):
    with_actuals = forecast.dropna(subset=f"actual_{horizon}")
    actual = with_actuals[f"actual_{horizon}"]
    predicted = with_actuals[f"predicted_{horizon}"]
    is_holdout = with_actuals.holdout
    assert (forecast[f"predicted_{horizon}"] >= 0).all()
    assert predicted[~is_holdout].sum() == approx(actual[~is_holdout].sum())
    assert actual[is_holdout].rank().corr(predicted[is_holdout].rank()) > 0.6
    baseline_mae = (actual[is_holdout] - actual[~is_holdout].mean()).abs().mean()
    assert (actual - predicted)[is_holdout].abs().mean() < {12: 0.5, 24: 0.7}[
        horizon
    ] * baseline_mae


def test_error_metrics_match_forecast_residuals(larger_dir, results, forecast):
    with_actuals = forecast.dropna(subset="actual_12")
    states = as_pandas(run_reference_sql("current_states", larger_dir))
    held_out = (
        with_actuals[with_actuals.holdout]
        .merge(states, how="left")
        .fillna({"archetype": "unlabelled"})
    )
    groups = {"all": held_out, **dict(list(held_out.groupby("archetype")))}
    error_table = results[forecasts.ltv_forecast_errors]
    assert set(error_table.archetype) == set(groups)
    for archetype, *metrics in error_table.itertuples(index=False):
        actual = groups[archetype].actual_12
        error = groups[archetype].predicted_12 - actual
        baseline_mae = (
            (actual - with_actuals[~with_actuals.holdout].actual_12.mean()).abs().mean()
        )
        expected_errors = error.abs().mean(), np.sqrt((error**2).mean()), error.mean()
        assert metrics == approx(
            [len(actual), actual.mean(), baseline_mae, *expected_errors]
        )


def test_targets_saved_models_and_attributions_are_consistent(
    spark, awkward_dir, tmp_path
):
    small_leaf_config = replace(SMALL_BOOSTING_TERMS, min_leaf_rows=3)
    result = forecasts.boosted_ltv_forecast(
        spark, awkward_dir, str(tmp_path), boosting=small_leaf_config
    )
    targets = run_reference_sql("future_revenue", awkward_dir)
    assert_same_rows(result.select(*targets.column_names), targets)

    predictions = result.select("user_id", "month", "predicted_12", "predicted_24")
    model = RevenueModel.load(spark, str(tmp_path / "revenue"))
    reloaded_predictions = model.predict(InputTables(spark, awkward_dir).features())
    assert_same_rows(reloaded_predictions.select(*predictions.columns), predictions)

    mtimes_before = get_file_mtimes(tmp_path)
    attributions = as_pandas(
        forecasts.ltv_attributions(spark, awkward_dir, str(tmp_path))
    )
    assert get_file_mtimes(tmp_path) == mtimes_before
    assert len(attributions) == targets.num_rows * 2 * len(PREDICTORS)
    attributions_12m = attributions[attributions.horizon == 12]
    by_user_month = attributions_12m.groupby(["user_id", "month"])
    expected = (
        as_pandas(predictions).set_index(["user_id", "month"]).sort_index().predicted_12
    )
    base_value = by_user_month.base_value.first()
    calibration_factor = model.calibration["12"]
    np.testing.assert_allclose(
        base_value + by_user_month.contribution.sum(), expected, atol=1e-9
    )
    log_prediction = (
        np.log1p(base_value / calibration_factor) + by_user_month.shapley_value.sum()
    )
    np.testing.assert_allclose(
        calibration_factor * np.expm1(log_prediction).clip(0), expected, atol=1e-9
    )

    importance = (
        attributions_12m.shapley_value.abs()
        .groupby(attributions_12m.feature)
        .transform("mean")
    )
    np.testing.assert_allclose(attributions_12m.importance, importance)
    assert set(attributions_12m.feature[attributions_12m.importance_rank == 1]) == {
        "avg_aum"
    }


def test_forecast_is_null_for_horizon_without_training_rows(spark, tmp_path):
    rows = [snapshot("trains", month(5), 1200.0), snapshot("held out 5", month(0), 9e9)]
    data_dir = write_tables(tmp_path, portfolio_snapshots=rows)
    for row in forecasts.boosted_ltv_forecast(
        spark, data_dir, boosting=SMALL_BOOSTING_TERMS
    ).collect():
        assert (row.predicted_12, row.predicted_24) == approx((0.25 / 1.005, None))


def test_uplift_matches_observed_effect_per_archetype(larger_dir, results):
    rows = results[outreach.uplift_t_learner]
    assert set(rows.intervention_type) == {
        "advisor_call",
        "fee_waiver",
        "learning_nudge",
    }
    assert len(rows) == 3 * run_reference_sql("realized_ltv", larger_dir).num_rows
    np.testing.assert_allclose(rows.cate, rows.treated_outcome - rows.control_outcome)

    labelled = rows.merge(as_pandas(run_reference_sql("current_states", larger_dir)))
    mean_cate = labelled.groupby(
        ["intervention_type", "archetype"], as_index=False
    ).cate.mean()
    effects = mean_cate.merge(
        as_pandas(run_reference_sql("intervention_effects", larger_dir))
    )
    assert len(effects) == 12 and (effects.cate - effects.effect).abs().max() < 1.5


def test_top_uplift_quintile_has_larger_observed_effect_than_bottom(results):
    gain_table = results[outreach.uplift_gain_table].sort_values("quintile")
    assert len(gain_table) == 15
    for _, quintiles in gain_table.groupby("intervention_type"):
        assert (
            quintiles.predicted_effect.is_monotonic_decreasing
            and np.ptp(quintiles.n) <= 1
        )
        assert (
            quintiles.observed_effect.iloc[0] - quintiles.observed_effect.iloc[-1] > 2
        )


def test_rare_treatments_are_skipped_and_names_cannot_cause_path_traversal(
    spark, awkward_dir, tmp_path
):
    rows = as_pandas(
        outreach.uplift_t_learner(
            spark, awkward_dir, str(tmp_path), SMALL_BOOSTING_TERMS
        )
    )
    assert set(rows.intervention_type) == {"../call"} and np.isfinite(rows.cate).all()
    assert [path.name for path in tmp_path.iterdir()] == ["uplift"]


def test_uplift_is_empty_when_control_group_is_too_small(spark):
    examples = spark.range(60).selectExpr(
        "id AS intervention_id",
        "if(id < 19, 'control', 'call') AS intervention_type",
        *[f"double(id) AS {name}" for name in ("outcome", *PREDICTORS)],
    )
    assert uplift.predict_uplift(
        uplift.fit_uplift(examples, SMALL_BOOSTING_TERMS), examples
    ).isEmpty()


def test_recommends_best_eligible_treatment_even_with_small_arm(spark):
    examples = spark.range(1_020).selectExpr(
        "id AS intervention_id",
        "element_at(array('control', 'call', 'visit'), int(id / 500) + 1) AS intervention_type",
        "CASE WHEN id < 500 THEN 1D WHEN id < 1000 THEN 4 * (id % 2) ELSE 99 END AS outcome",
        *[f"double(id % 2) AS {name}" for name in PREDICTORS],
    )
    models = uplift.fit_uplift(examples, BoostingConfig(trees=1))
    assert {model.getMinInstancesPerNode() for model in models.models.values()} == {20}

    def get_recommendations(*eligible: str) -> list:
        recommendations = uplift.recommend_interventions(models, examples, eligible)
        return sorted(
            set(
                recommendations.select(
                    "hhi", "best_intervention", "expected_uplift"
                ).collect()
            )
        )

    assert get_recommendations() == [(0, "visit", 98), (1, "visit", 98)]
    assert get_recommendations("call") == [(0, "control", 0), (1, "call", 3)]


def test_each_uplift_model_is_evaluated_once_per_row(spark, capsys):
    examples = spark.range(60).selectExpr(
        "id AS intervention_id",
        "element_at(array('control', 'call', 'visit'), int(id / 20) + 1) AS intervention_type",
        *[f"double(id) AS {name}" for name in ("outcome", *PREDICTORS)],
    )
    uplift.predict_uplift(
        uplift.fit_uplift(examples, BoostingConfig(trees=1)), examples
    ).explain()
    assert capsys.readouterr().out.count("boosted(") == 3


def test_gain_table_breaks_ties_by_id(spark):
    effects = [1.0, 9.0, 1.0, 1.0, 1.0, 1.0, -3.0]
    rows = [
        ("call", e, n, ("call", "control")[n % 2], float(n))
        for n, e in enumerate(effects)
    ]
    scored = create_small_df(
        spark,
        rows,
        "treatment string, cate double, intervention_id int, intervention_type string, "
        "outcome double",
    )
    assert [row[1:] for row in sorted(build_gain_table(scored).collect())] == [
        (1, 2, 1, 5.0, -1.0),
        (2, 1, 1, 1.0, None),
        (3, 2, 1, 1.0, 1.0),
        (4, 1, 0, 1.0, None),
        (5, 1, 1, -3.0, None),
    ]
