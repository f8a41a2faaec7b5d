"""Feature drift and revision reports."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from foliomill.domain import HOLDOUT_START, LAST_DELIVERY
from foliomill.operators import monitoring
from foliomill.plans.inputs import InputTables


def feature_drift(
    spark: SparkSession, data_dir: str, since: date = HOLDOUT_START
) -> DataFrame:
    """Compute each predictor's monthly drift against the baseline period before ``since``."""
    return monitoring.feature_drift(InputTables(spark, data_dir).features(), since)


def feature_revisions(
    spark: SparkSession, data_dir: str, as_of: datetime = LAST_DELIVERY
) -> DataFrame:
    """Measure how late-arriving and corrected rows changed the features known at ``as_of``.

    Shows how long a month's features take to stabilize, and therefore how much training-serving
    skew to expect.
    """
    as_of_df = InputTables(spark, data_dir, received_before=as_of).features()
    return monitoring.feature_revisions(
        as_of_df, InputTables(spark, data_dir).features()
    )
