"""Train, evaluate and explain gradient-boosted fee revenue forecasts."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from foliomill.domain import (
    DEFAULT_BOOSTING_CONFIG,
    DEFAULT_FEE_CONFIG,
    USER_MONTH_KEY,
    BoostingConfig,
    FeeConfig,
)
from foliomill.models.attributions import explain_revenue, with_importance
from foliomill.models.revenue import (
    RevenueModel,
    compute_forecast_errors,
    build_revenue_examples,
)
from foliomill.operators.matrix import attach_labels
from foliomill.plans.inputs import InputTables
from foliomill.plans.modeling.artifacts import prepare_model_dir, load_saved_model
from foliomill.sources.files import join
from foliomill.sources.scratch import materialize, new_scratch_path


def boosted_ltv_forecast(
    spark: SparkSession,
    data_dir: str,
    artifact_dir: str | None = None,
    fees: FeeConfig = DEFAULT_FEE_CONFIG,
    boosting: BoostingConfig = DEFAULT_BOOSTING_CONFIG,
) -> DataFrame:
    """Fit and save a model per horizon, and return actual and predicted revenue per user-month."""
    examples_df = _build_revenue_examples(InputTables(spark, data_dir), fees)
    model = RevenueModel.fit(examples_df, fees.horizons, boosting)
    model.save(spark, prepare_model_dir(spark, artifact_dir, "revenue"))
    revenue_cols = [
        f"{prefix}_{horizon}"
        for prefix in ("actual", "predicted")
        for horizon in fees.horizons
    ]
    return model.predict(examples_df).select(*USER_MONTH_KEY, "holdout", *revenue_cols)


def ltv_forecast_errors(
    spark: SparkSession,
    data_dir: str,
    horizon: int = 12,
    fees: FeeConfig = DEFAULT_FEE_CONFIG,
    boosting: BoostingConfig = DEFAULT_BOOSTING_CONFIG,
    artifact_dir: str | None = None,
) -> DataFrame:
    """Compute forecast errors for one horizon on holdout users, per archetype.

    Evaluates the model saved in ``artifact_dir`` if there is one, and otherwise fits a new model.
    """
    inputs = InputTables(spark, data_dir)
    examples_df = _build_revenue_examples(inputs, replace(fees, horizons=(horizon,)))
    model = load_saved_model(spark, artifact_dir, "revenue", RevenueModel)
    model = model or RevenueModel.fit(examples_df, (horizon,), boosting)
    return compute_forecast_errors(
        attach_labels(model.predict(examples_df), inputs.states()), horizon
    )


def ltv_attributions(
    spark: SparkSession,
    data_dir: str,
    artifact_dir: str | None = None,
    fees: FeeConfig = DEFAULT_FEE_CONFIG,
    boosting: BoostingConfig = DEFAULT_BOOSTING_CONFIG,
) -> DataFrame:
    """Return each feature's Shapley value for every forecast, and its global importance rank.

    Uses the model saved in ``artifact_dir`` without retraining. If none exists, fits and saves one.
    """
    artifact_dir = artifact_dir or new_scratch_path(spark, "models")
    examples_df = _build_revenue_examples(InputTables(spark, data_dir), fees)
    if (
        model := load_saved_model(spark, artifact_dir, "revenue", RevenueModel)
    ) is None:
        model = RevenueModel.fit(examples_df, fees.horizons, boosting)
        model.save(spark, prepare_model_dir(spark, artifact_dir, "revenue"))
    return with_importance(
        explain_revenue(model, join(artifact_dir, "revenue"), examples_df)
    )


def _build_revenue_examples(inputs: InputTables, fees: FeeConfig) -> DataFrame:
    return materialize(build_revenue_examples(inputs.features(), fees))
