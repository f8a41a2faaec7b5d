"""Forecasts of discounted fee revenue from one month's features, with one ensemble per horizon."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expm1, lit, log1p, sqrt, try_divide

from foliomill.domain import (
    DEFAULT_BOOSTING_CONFIG,
    DEFAULT_FEE_CONFIG,
    PREDICTORS,
    USER_MONTH_KEY,
    BoostingConfig,
    FeeConfig,
)
from foliomill.functions.bounds import clip_lower
from foliomill.models.boosting import Ensembles
from foliomill.models.training import is_holdout_user
from foliomill.operators.revenue import with_archetype_rollup, with_future_revenue
from foliomill.sources import files


def build_revenue_examples(
    features: DataFrame, fee_config: FeeConfig = DEFAULT_FEE_CONFIG
) -> DataFrame:
    """Return all feature rows with ``actual_<horizon>`` revenue and a per-user ``holdout`` flag."""
    examples = with_future_revenue(
        features.select(*USER_MONTH_KEY, *PREDICTORS), fee_config
    )
    return examples.withColumn("holdout", is_holdout_user())


@dataclass(frozen=True)
class RevenueModel:
    """A tree ensemble predicting ``ln(1 + revenue)`` and a ``calibration`` factor per horizon.

    Revenue spans five orders of magnitude, so without the log transform a few large accounts would
    dominate the fit. Inverting the transform underestimates the mean, so the calibration factor
    rescales the forecasts to match the actual total on the training set.
    """

    ensembles: Ensembles
    calibration: dict[str, float]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        horizons: tuple[int, ...],
        boosting_config: BoostingConfig = DEFAULT_BOOSTING_CONFIG,
    ) -> "RevenueModel":
        """Fit one ensemble per horizon on non-holdout rows with known revenue."""
        train_dfs = {
            str(horizon): examples.withColumn("actual", col(f"actual_{horizon}"))
            .filter(~col("holdout") & col("actual").isNotNull())
            .withColumn("label", log1p("actual"))
            for horizon in horizons
        }
        ensembles = Ensembles.fit(
            examples.sparkSession, train_dfs, list(USER_MONTH_KEY), boosting_config
        )
        factor = try_divide(F.sum("actual"), F.sum(_log_to_revenue(col("output"))))
        calibration = {
            horizon: ensembles.predict(train_df, {horizon: "output"})
            .agg(factor)
            .first()[0]
            or 1.0
            for horizon, train_df in train_dfs.items()
        }
        return cls(ensembles, calibration)

    def forecast(self, horizon: str, log_prediction: Column) -> Column:
        """Convert a horizon's log-scale prediction to calibrated, non-negative revenue."""
        return self.calibration[horizon] * _log_to_revenue(log_prediction)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_<horizon>``; null for a horizon that had no training rows."""
        output_cols = {horizon: f"predicted_{horizon}" for horizon in self.calibration}
        forecasts = {
            name: self.forecast(horizon, col(name))
            for horizon, name in output_cols.items()
        }
        return self.ensembles.predict(df, output_cols).withColumns(forecasts)

    def save(self, spark: SparkSession, model_dir: str) -> None:
        self.ensembles.save(spark, model_dir)
        files.write_json(
            spark, files.join(model_dir, "calibration.json"), self.calibration
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "RevenueModel":
        calibration = files.read_required_json(
            spark, files.join(model_dir, "calibration.json")
        )
        return cls(Ensembles.load(spark, model_dir), calibration)


def compute_forecast_errors(forecasts: DataFrame, horizon: int) -> DataFrame:
    """Compute holdout error metrics per ``archetype``, with the training mean as a baseline."""
    actual = col(f"actual_{horizon}")
    error = col(f"predicted_{horizon}") - actual
    (training_mean,) = forecasts.filter(~col("holdout")).agg(avg(actual)).first()
    holdout_df = forecasts.filter(col("holdout") & actual.isNotNull())
    return (
        with_archetype_rollup(holdout_df)
        .groupBy("archetype")
        .agg(
            count("*").alias("n"),
            avg(actual).alias("mean_actual"),
            avg(F.abs(actual - lit(training_mean))).alias("baseline_mae"),
            avg(F.abs(error)).alias("mae"),
            sqrt(avg(error * error)).alias("rmse"),
            avg(error).alias("bias"),
        )
    )


def _log_to_revenue(log_prediction: Column) -> Column:
    return clip_lower(expm1(log_prediction), 0)
