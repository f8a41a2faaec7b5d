"""Per-user predictions of churn risk, next month's archetype and high-value propensity."""

from pyspark.sql import DataFrame, SparkSession

from foliomill.domain import USER_MONTH_KEY
from foliomill.models import logit
from foliomill.models.cox import CoxModel
from foliomill.operators.survival import churn_durations
from foliomill.plans.inputs import InputTables
from foliomill.plans.modeling.artifacts import prepare_model_dir, load_saved_model
from foliomill.sources.scratch import materialize


def cox_churn_model(
    spark: SparkSession, data_dir: str, artifact_dir: str | None = None
) -> DataFrame:
    """Fit and save the Cox churn model, and return its coefficients and hazard ratios."""
    inputs = InputTables(spark, data_dir)
    model = CoxModel.fit(inputs.account_months(), churn_durations(inputs.states()))
    model.save(spark, prepare_model_dir(spark, artifact_dir, "survival"))
    return model.coefficient_table(spark)


def cox_churn_scores(
    spark: SparkSession, data_dir: str, artifact_dir: str | None = None
) -> DataFrame:
    """Score retained users' 30-day and 90-day churn risk with a saved or newly fitted Cox model."""
    inputs = InputTables(spark, data_dir)
    features_df = materialize(inputs.account_months())
    durations_df = materialize(churn_durations(inputs.states()))
    saved_model = load_saved_model(spark, artifact_dir, "survival", CoxModel)
    return (saved_model or CoxModel.fit(features_df, durations_df)).predict(
        features_df, durations_df
    )


def transition_logit(
    spark: SparkSession, data_dir: str, artifact_dir: str | None = None
) -> DataFrame:
    """Fit and save the multinomial logit transition model.

    Returns the probabilities of next month's archetype for each labelled user-month.
    """
    inputs = InputTables(spark, data_dir)
    examples_df = materialize(
        logit.build_transition_examples(inputs.features(), inputs.states())
    )
    model = logit.LogitModel.fit(examples_df, "next_archetype")
    model.save(spark, prepare_model_dir(spark, artifact_dir, "transition"))
    return logit.predict_transitions(model, examples_df).select(
        *USER_MONTH_KEY,
        "archetype",
        "next_archetype",
        "holdout",
        *logit.TRANSITION_OUTCOMES
    )


def high_value_propensity(
    spark: SparkSession, data_dir: str, artifact_dir: str | None = None
) -> DataFrame:
    """Fit and save the upgrade propensity model.

    Returns the probability that each casual or active user becomes high-value within six months.
    """
    inputs = InputTables(spark, data_dir)
    examples_df = materialize(
        logit.build_upgrade_examples(inputs.features(), inputs.states())
    )
    model = logit.LogitModel.fit(examples_df, "became_high_value")
    model.save(spark, prepare_model_dir(spark, artifact_dir, "upgrade"))
    return logit.predict_upgrades(model, examples_df).select(
        *USER_MONTH_KEY, "archetype", "became_high_value", "holdout", "propensity"
    )


def propensity_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted high-value propensity with the observed rate for holdout users."""
    return logit.compute_upgrade_calibration(high_value_propensity(spark, data_dir))
