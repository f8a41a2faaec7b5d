"""Average and per-user treatment effects of outreach interventions."""

from pyspark.sql import DataFrame, SparkSession

from foliomill.domain import DEFAULT_BOOSTING_CONFIG, BoostingConfig
from foliomill.models import uplift
from foliomill.models.training import is_holdout_user
from foliomill.operators import experiments
from foliomill.operators.versions import get_latest_month_per_user
from foliomill.plans.inputs import InputTables
from foliomill.plans.modeling.artifacts import prepare_model_dir
from foliomill.sources.parquet import read_table
from foliomill.sources.scratch import materialize
from foliomill.sources.tables import INTERVENTIONS


def intervention_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each intervention type's average treatment effect versus control, per archetype."""
    interventions_df = read_table(spark, data_dir, INTERVENTIONS)
    return experiments.intervention_effects(
        interventions_df, InputTables(spark, data_dir).states()
    )


def experiment_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check pre-assignment covariate balance between each treatment group and the control group."""
    interventions_df = read_table(spark, data_dir, INTERVENTIONS)
    examples_df = experiments.build_uplift_examples(
        interventions_df, InputTables(spark, data_dir).features()
    )
    return experiments.compute_covariate_balance(examples_df)


def uplift_t_learner(
    spark: SparkSession,
    data_dir: str,
    artifact_dir: str | None = None,
    boosting: BoostingConfig = DEFAULT_BOOSTING_CONFIG,
) -> DataFrame:
    """Fit and save a model per intervention type, and return the CATE per user and intervention."""
    features_df = materialize(InputTables(spark, data_dir).features())
    models = uplift.fit_uplift(
        _build_uplift_examples(spark, data_dir, features_df), boosting
    )
    models.save(spark, prepare_model_dir(spark, artifact_dir, "uplift"))
    return uplift.predict_uplift(
        models, get_latest_month_per_user(features_df)
    ).selectExpr(
        "user_id",
        "treatment AS intervention_type",
        "month",
        "treated_outcome",
        "control_outcome",
        "cate",
    )


def uplift_gain_table(
    spark: SparkSession,
    data_dir: str,
    boosting: BoostingConfig = DEFAULT_BOOSTING_CONFIG,
) -> DataFrame:
    """Compute the observed uplift for holdout users, by quintile of predicted uplift."""
    examples_df = _build_uplift_examples(
        spark, data_dir, InputTables(spark, data_dir).features()
    )
    models = uplift.fit_uplift(examples_df.filter(~is_holdout_user()), boosting)
    return uplift.evaluate_uplift(models, examples_df.filter(is_holdout_user()))


def _build_uplift_examples(
    spark: SparkSession, data_dir: str, features_df: DataFrame
) -> DataFrame:
    interventions_df = read_table(spark, data_dir, INTERVENTIONS)
    return materialize(experiments.build_uplift_examples(interventions_df, features_df))
