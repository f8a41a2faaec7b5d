"""Batch scoring job that applies every saved model to each user's latest month."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, coalesce, col, lit, when

from foliomill.domain import UPGRADABLE_ARCHETYPES, USER_MONTH_KEY
from foliomill.functions.dates import calendar_months_between
from foliomill.models import logit
from foliomill.models.boosting import Ensembles
from foliomill.models.cox import CoxModel
from foliomill.models.revenue import RevenueModel
from foliomill.models.segments import SegmentModel, label_segments
from foliomill.models.uplift import recommend_interventions
from foliomill.operators.survival import RISK_HORIZONS, churn_durations
from foliomill.operators.versions import get_latest_month_per_user
from foliomill.plans.inputs import InputTables
from foliomill.plans.modeling.artifacts import model_card_path
from foliomill.plans.modeling.training import load_or_build_features, train_all_models
from foliomill.session import run_concurrently
from foliomill.settings import Settings
from foliomill.sources import files
from foliomill.sources.parquet import write_table
from foliomill.sources.scratch import lookup_table, materialize, new_scratch_path

MODEL_TYPES = {
    "segmentation": SegmentModel,
    "survival": CoxModel,
    "transition": logit.LogitModel,
    "upgrade": logit.LogitModel,
    "revenue": RevenueModel,
    "uplift": Ensembles,
}


def score_all_users(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Predict each user's segment, churn risks, next archetype, revenue and best intervention.

    The result overwrites ``user_scores`` in the processed data directory.

    Saved models are reused; training runs only if a model card is missing or empty. If a user's
    latest month has no label, the archetype is imputed as the most common one in their segment and
    flagged with ``archetype_inferred``. Churn risks are null for churned users, and the upgrade
    propensity is null unless the user is casual or active. The best intervention is chosen from all
    fitted interventions, or from ``settings.eligible_interventions`` if set, and falls back to
    ``control`` if none has a positive uplift.
    """
    settings = settings or Settings.load(new_scratch_path(spark, "scoring"))
    artifact_dir = settings.model_artifacts_dir
    if not all(
        files.read_json(spark, model_card_path(artifact_dir, name))
        for name in MODEL_TYPES
    ):
        train_all_models(spark, data_dir, settings)
    loaders = [
        partial(model_cls.load, spark, files.join(artifact_dir, name))
        for name, model_cls in MODEL_TYPES.items()
    ]
    models = dict(zip(MODEL_TYPES, run_concurrently(spark, loaders)))

    features_df = load_or_build_features(spark, data_dir, settings)
    users_df = materialize(
        models["segmentation"].predict(get_latest_month_per_user(features_df))
    )
    churn_risk_df = models["survival"].predict(
        users_df,
        _build_tenure_table(features_df, InputTables(spark, data_dir).states()),
    )
    scored_df = _with_inferred_archetype(users_df).join(
        churn_risk_df.drop("month"), "user_id", "left"
    )
    scored_df = logit.predict_transitions(models["transition"], scored_df)
    scored_df = logit.predict_upgrades(models["upgrade"], scored_df)
    scored_df = models["revenue"].predict(scored_df)
    scored_df = recommend_interventions(
        models["uplift"], scored_df, settings.eligible_interventions
    )

    can_upgrade = col("archetype").isin(*UPGRADABLE_ARCHETYPES)
    output_df = scored_df.select(
        *USER_MONTH_KEY,
        "archetype",
        "archetype_inferred",
        "segment",
        array_max("probabilities").alias("segment_probability"),
        *RISK_HORIZONS,
        *logit.TRANSITION_OUTCOMES,
        when(can_upgrade, col("propensity")).alias("propensity"),
        *[f"predicted_{horizon}" for horizon in models["revenue"].calibration],
        "best_intervention",
        "expected_uplift",
    )
    return write_table(output_df, settings.data_processed_dir, "user_scores")


def _build_tenure_table(features_df: DataFrame, states_df: DataFrame) -> DataFrame:
    """Return churn durations, adding unlabelled users as censored at their observed tenure."""
    unlabelled_df = (
        features_df.groupBy("user_id")
        .agg(
            calendar_months_between(F.max("month"), F.min("month")).alias(
                "duration_months"
            )
        )
        .join(states_df, "user_id", "left_anti")
        .withColumn("churned", lit(False))
    )
    return (
        churn_durations(states_df)
        .select(*unlabelled_df.columns)
        .unionByName(unlabelled_df)
    )


def _with_inferred_archetype(users_df: DataFrame) -> DataFrame:
    segment_labels_df = (
        label_segments(users_df).select("segment", "predicted").distinct()
    )
    imputed_cols = {
        "archetype_inferred": col("archetype").isNull() & col("predicted").isNotNull(),
        "archetype": coalesce("archetype", "predicted"),
    }
    return users_df.join(
        lookup_table(segment_labels_df), "segment", "left"
    ).withColumns(imputed_cols)
