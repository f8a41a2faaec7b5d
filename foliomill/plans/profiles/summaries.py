"""Summary statistics and samples of the feature table and the daily snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from foliomill.operators import profiling
from foliomill.operators.sampling import select_first_users, preview
from foliomill.plans.inputs import InputTables
from foliomill.sources.tables import SNAPSHOTS


def feature_matrix_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature table's size and its null rate excluding the rolling metrics."""
    return profiling.summarize_feature_matrix(InputTables(spark, data_dir).matrix())


def feature_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the null values in each column of the feature table."""
    return profiling.null_profile(InputTables(spark, data_dir).matrix())


def describe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, standard deviation, min, max and exact quartiles of each feature."""
    return profiling.describe_features(InputTables(spark, data_dir).features())


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise feature correlations to identify redundant model inputs."""
    return profiling.feature_correlations(InputTables(spark, data_dir).features())


def features_by_archetype(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each feature separates the archetypes, without fitting a model."""
    return profiling.features_by_archetype(InputTables(spark, data_dir).matrix())


def approx_snapshot_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate monthly quartiles of the eight daily account measures."""
    measures = SNAPSHOTS.measures
    return profiling.approx_monthly_quartiles(
        InputTables(spark, data_dir).daily(*measures), measures
    )


def approx_trading_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users who traded in the trailing 30 and 90 days, per day."""
    return profiling.approx_trading_users(
        InputTables(spark, data_dir).daily("num_trades_today")
    )


def first_users_history(
    spark: SparkSession, data_dir: str, n_users: int = 50
) -> DataFrame:
    """Return the full history of the first users by ID, as a deterministic sample for smoke tests."""
    inputs = InputTables(spark, data_dir)
    return inputs.histories(
        select_first_users(inputs.valid(SNAPSHOTS), n_users), *SNAPSHOTS.measures
    )


def feature_matrix_preview(
    spark: SparkSession, data_dir: str, n_rows: int = 3, user_id: str | None = None
) -> DataFrame:
    """Return the first ``n_rows`` of the feature table in key order, optionally for a single user.

    Every user has at least one row and features are independent across users, so they only need to
    be computed for the first ``n_rows`` users.
    """
    inputs = InputTables(spark, data_dir)
    snapshots_df = inputs.valid(SNAPSHOTS)
    if user_id is not None:
        snapshots_df = snapshots_df.filter(col("user_id") == user_id)
    return preview(inputs.matrix(select_first_users(snapshots_df, n_rows)), n_rows)
