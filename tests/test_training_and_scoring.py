"""Tests for the restartable training job and for scoring with its saved models."""

import json
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest

from foliomill.models import logit, uplift
from foliomill.models.boosting import Ensembles
from foliomill.plans.modeling.outlook import cox_churn_scores
from foliomill.plans.modeling.scoring import MODEL_TYPES, score_all_users
from foliomill.plans.modeling.training import train_all_models
from foliomill.settings import Settings
from tests.compare import as_pandas, assert_same_rows, run_reference_sql


@pytest.fixture(scope="module")
def settings(tmp_path_factory):
    return Settings.load(str(tmp_path_factory.mktemp("home")), {"BOOSTING_TREES": "4"})


@pytest.fixture(scope="module")
def cards(spark, sample_dir, settings):
    return as_pandas(train_all_models(spark, sample_dir, settings))


def get_model_mtimes(settings: Settings) -> dict[str, int]:
    model_paths = Path(settings.model_artifacts_dir).glob("*/model.json")
    return {path.parent.name: path.stat().st_mtime_ns for path in model_paths}


def models_refitted_since(
    mtimes_before: dict[str, int], settings: Settings
) -> set[str]:
    return {
        name
        for name, mtime in get_model_mtimes(settings).items()
        if mtime != mtimes_before[name]
    }


def test_every_model_is_saved_with_parameters_and_metrics(cards, settings):
    assert cards.groupby("model").kind.nunique().to_dict() == dict.fromkeys(
        MODEL_TYPES, 2
    )
    card = json.loads(
        Path(settings.model_artifacts_dir, "revenue", "card.json").read_text()
    )
    assert card["parameters"]["trees"] == 4
    assert (
        card["metrics"]["holdout_mae_12"] < card["metrics"]["holdout_baseline_mae_12"]
    )


def test_saved_uplift_model_matches_model_card(spark, sample_dir, settings, cards):
    model_dir = Path(settings.model_artifacts_dir, "uplift")
    ensembles = Ensembles.load(spark, str(model_dir))
    card = json.loads((model_dir / "card.json").read_text())
    for model in ensembles.models.values():
        assert model.getMinInstancesPerNode() == card["parameters"]["min_leaf_rows"]
        assert model.getNumTrees == card["parameters"]["trees"]
    assignments = as_pandas(run_reference_sql("measured_assignments", sample_dir))
    examples = assignments.merge(
        as_pandas(run_reference_sql("portfolio_features", sample_dir))
    )
    counts = examples.intervention_type.value_counts()
    assert ensembles.n_rows == counts[counts >= uplift.MIN_EXAMPLES].to_dict()


def test_scoring_uses_saved_models(spark, sample_dir, settings, cards):
    mtimes_before = get_model_mtimes(settings)
    scores_df = score_all_users(spark, sample_dir, settings)
    assert not models_refitted_since(mtimes_before, settings)
    assert Path(settings.data_processed_dir, "user_scores.parquet", "_SUCCESS").exists()

    churn_risk_df = cox_churn_scores(spark, sample_dir).drop("relative_hazard")
    assert_same_rows(
        scores_df.select(*churn_risk_df.columns).join(
            churn_risk_df, "user_id", "left_semi"
        ),
        churn_risk_df,
    )

    scores = as_pandas(scores_df)
    assert sorted(scores.user_id) == sorted(
        as_pandas(run_reference_sql("realized_ltv", sample_dir)).user_id
    )
    states = as_pandas(run_reference_sql("current_states", sample_dir))
    is_churned = scores.user_id.isin(states.user_id[states.archetype == "churned"])
    assert (scores.risk_90.isna() == is_churned).all()
    labelled = scores[~scores.archetype_inferred]
    assert len(labelled) == len(labelled.merge(states)) < len(scores)
    non_null_columns = [
        "archetype",
        "segment",
        "predicted_12",
        "predicted_24",
        "best_intervention",
    ]
    assert scores[non_null_columns].notna().all(axis=None)
    assert (
        scores.propensity.notna() == scores.archetype.isin(["casual", "active"])
    ).all()
    assert (
        (scores.best_intervention == "control") == (scores.expected_uplift == 0)
    ).all()
    probability_sums = scores[list(logit.TRANSITION_OUTCOMES)].sum(axis=1)
    np.testing.assert_allclose(probability_sums, 1)


def test_restart_trains_only_unfinished_models(
    spark, sample_dir, settings, cards, monkeypatch
):
    def raise_interrupted(*args):
        raise InterruptedError

    new_settings = replace(settings, boosting_trees=5)
    mtimes_before = get_model_mtimes(settings)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(uplift, "fit_uplift", raise_interrupted)
        train_all_models(spark, sample_dir, new_settings)
    assert models_refitted_since(mtimes_before, settings) == {"revenue"}

    mtimes_before = get_model_mtimes(settings)
    train_all_models(spark, sample_dir, new_settings)
    assert models_refitted_since(mtimes_before, settings) == {"uplift"}
