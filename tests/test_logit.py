"""Tests for the transition and upgrade models: target labels, holdout accuracy and edge cases."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from foliomill.domain import ARCHETYPES, PREDICTORS
from foliomill.models import logit
from foliomill.plans.modeling.outlook import high_value_propensity, transition_logit
from tests.compare import as_pandas, assert_same_rows, run_reference_sql


def get_future_labels(
    pdf: pd.DataFrame, data_dir: str, months_ahead: range
) -> list[list]:
    """For each row, return the user's label at each offset in ``months_ahead``."""
    states = as_pandas(run_reference_sql("current_states", data_dir)).itertuples()
    labels = {
        (s.user_id, 12 * s.month.year + s.month.month): s.archetype for s in states
    }
    return [
        [
            labels.get((user_id, 12 * day.year + day.month + offset))
            for offset in months_ahead
        ]
        for user_id, day in zip(pdf.user_id, pdf.month)
    ]


def make_examples(
    spark, label_expr: str, feature_expr: str = "if(id % 7 = 0, NULL, 1 + id / 10)"
):
    """Build 60 examples from SQL expressions over ``id``, with the last 20 as the holdout set."""
    return spark.range(60).selectExpr(
        "string(id) AS user_id",
        "DATE '2022-01-01' AS month",
        "'casual' AS archetype",
        "id >= 40 AS holdout",
        f"string({label_expr}) AS next_archetype",
        *[f"double({feature_expr}) AS {name}" for name in PREDICTORS],
    )


def test_transition_model_beats_frequency_baseline_on_holdout_months(spark, larger_dir):
    pdf = as_pandas(transition_logit(spark, larger_dir))
    assert [[name] for name in pdf.next_archetype] == get_future_labels(
        pdf, larger_dir, range(1, 2)
    )
    assert (pdf.holdout == (pdf.month >= date(2023, 7, 1))).all()
    np.testing.assert_allclose(pdf[list(logit.TRANSITION_OUTCOMES)].sum(axis=1), 1)

    labelled = pdf.dropna(subset="next_archetype")
    training = labelled[~labelled.holdout]
    holdout = labelled[labelled.holdout]
    counts = pd.crosstab(training.archetype, training.next_archetype) + 1
    baseline_probs = counts.div(counts.sum(axis=1), axis=0).loc[
        holdout.archetype, list(ARCHETYPES)
    ]
    actual_one_hot = holdout.next_archetype.to_numpy()[:, None] == np.array(ARCHETYPES)
    predicted_probs = holdout[list(logit.TRANSITION_OUTCOMES)].to_numpy()
    assert (
        predicted_probs.argmax(axis=1) == actual_one_hot.argmax(axis=1)
    ).mean() > 0.9
    assert (
        np.log(predicted_probs[actual_one_hot]).mean()
        > np.log(baseline_probs.to_numpy()[actual_one_hot]).mean()
    )


def test_propensity_ranks_holdout_users(spark, larger_dir):
    scored_df = high_value_propensity(spark, larger_dir)
    pdf = as_pandas(scored_df)
    assert (
        set(pdf.archetype) == {"casual", "active"}
        and pdf.propensity.between(0, 1).all()
    )
    assert (pdf.holdout == pdf.user_id.str.endswith(("0", "5"))).all()
    holdout = pdf[pdf.holdout].dropna()
    upgraded = holdout.became_high_value.astype(bool)
    scores = holdout.propensity
    assert (
        np.greater.outer(
            scores[upgraded].to_numpy(), scores[~upgraded].to_numpy()
        ).mean()
        > 0.7
    )

    ranked = holdout.sort_values(
        ["propensity", "user_id", "month"], ascending=[False, True, True]
    )
    by_archetype = ranked.groupby("archetype").propensity
    ranked["quintile"] = (
        5 * by_archetype.cumcount() // by_archetype.transform("size") + 1
    )
    quintiles = dict(list(ranked.groupby(["archetype", "quintile"])))
    calibration = logit.compute_upgrade_calibration(scored_df).collect()
    assert len(calibration) == len(quintiles) == 10
    for row in calibration:
        quintile = quintiles[row.archetype, row.quintile]
        rates = quintile.propensity.mean(), quintile.became_high_value.mean()
        assert row[2:] == approx((len(quintile), *rates))


def test_upgrade_label_uses_six_calendar_month_horizon(spark, awkward_dir):
    pdf = as_pandas(high_value_propensity(spark, awkward_dir))
    expected = [
        "high_value" in labels if day <= date(2023, 7, 1) else None
        for day, labels in zip(
            pdf.month, get_future_labels(pdf, awkward_dir, range(1, 7))
        )
    ]
    assert list(pdf.became_high_value) == expected
    assert set(expected) == {True, False, None} and pdf.propensity.between(0, 1).all()


@pytest.mark.parametrize(
    ("next_archetype", "expected"), [("NULL", (0.25,) * 4), ("'active'", (0, 1, 0, 0))]
)
def test_predictions_are_constant_with_fewer_than_two_classes(
    spark, next_archetype, expected
):
    examples_df = make_examples(spark, next_archetype)
    predictions_df = logit.predict_transitions(
        logit.LogitModel.fit(examples_df, "next_archetype"), examples_df
    )
    assert predictions_df.select(*logit.TRANSITION_OUTCOMES).distinct().collect() == [
        expected
    ]


def test_holdout_rows_do_not_leak_into_saved_model(spark, tmp_path):
    examples_df = make_examples(spark, "if(id < 20, 'casual', 'churned')")
    corrupted_df = examples_df.where("NOT holdout").union(
        make_examples(spark, "'active'", "1e6").where("holdout")
    )
    logit.LogitModel.fit(corrupted_df, "next_archetype").save(spark, str(tmp_path))
    expected_df = logit.predict_transitions(
        logit.LogitModel.fit(examples_df, "next_archetype"), examples_df
    )
    reloaded_model = logit.LogitModel.load(spark, str(tmp_path))
    assert_same_rows(
        logit.predict_transitions(reloaded_model, examples_df), expected_df
    )
    assert expected_df.where("user_id = '39'").first().p_churned == approx(1, abs=0.1)
