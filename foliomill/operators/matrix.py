"""Build the feature table: fourteen features and two labels per user and month."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, max_by, when

from foliomill.domain import (
    FEATURES,
    LABELS,
    DEFAULT_RISK_CONFIG,
    USER_MONTH_KEY,
    RiskConfig,
)
from foliomill.functions.dates import truncate_to_month, calendar_months_between
from foliomill.functions.finance import clipped_growth_rate, drawdown_from_peak
from foliomill.functions.statistics import pearson_correlation
from foliomill.operators.behavior import (
    behavior_aggregates,
    with_behavior_inputs,
    with_deposit_regularity,
)
from foliomill.operators.portfolio import portfolio_aggregates
from foliomill.operators.risk import aggregate_monthly_with_risk
from foliomill.operators.signals import (
    by_month,
    monthly_window,
    cumulative_frame,
    with_daily_signals,
)

# Snapshot columns required to compute the features.
FEATURE_INPUTS = (
    "aum",
    "num_positions",
    "top_holding_pct",
    "cash_pct",
    "num_trades_today",
)


def compute_monthly_features(
    daily_df: DataFrame,
    calendar_df: DataFrame,
    terms: RiskConfig = DEFAULT_RISK_CONFIG,
    **extra_aggs: Column,
) -> DataFrame:
    """Compute all fourteen features in one shuffle by user, without joining the three groups.

    Additional aggregates over each month's snapshots can be passed as keyword arguments.
    """
    aggregates = portfolio_aggregates() | behavior_aggregates() | extra_aggs
    monthly_df = aggregate_monthly_with_risk(
        with_behavior_inputs(daily_df), calendar_df, aggregates, terms
    )
    return with_deposit_regularity(monthly_df).select(
        *USER_MONTH_KEY, *FEATURES, *extra_aggs
    )


def attach_labels(monthly_df: DataFrame, states_df: DataFrame) -> DataFrame:
    """Left join both labels, keeping unlabelled rows and ignoring unmatched labels."""
    return monthly_df.join(
        states_df.select(*USER_MONTH_KEY, *LABELS), list(USER_MONTH_KEY), "left"
    )


def feature_matrix(
    daily_df: DataFrame,
    calendar_df: DataFrame,
    states_df: DataFrame,
    terms: RiskConfig = DEFAULT_RISK_CONFIG,
    **extra_aggs: Column,
) -> DataFrame:
    """Build the labelled feature table, with one row per user and month that has a snapshot."""
    return attach_labels(
        compute_monthly_features(daily_df, calendar_df, terms, **extra_aggs), states_df
    )


def join_feature_groups(*feature_dfs: DataFrame) -> DataFrame:
    """Full outer join monthly feature tables on user and month."""
    return reduce(
        lambda left, right: left.join(right, list(USER_MONTH_KEY), "full"), feature_dfs
    )


def compute_reference_features(daily_df: DataFrame) -> DataFrame:
    """Compute the standard definitions of three features that the feature table approximates.

    ``drs_pearson`` is a true correlation, ``path_drawdown`` requires the peak to precede the
    trough, and ``growth_vs_prior_month`` compares the closing balances of consecutive months.
    """
    month_to_date = cumulative_frame(
        Window.partitionBy("user_id", truncate_to_month("date")).orderBy("date")
    )
    signals_df = with_daily_signals(daily_df).withColumn(
        "peak", F.max("aum").over(month_to_date)
    )
    monthly_df = by_month(signals_df).agg(
        pearson_correlation(col("daily_return"), col("next_trades")).alias(
            "drs_pearson"
        ),
        F.max(drawdown_from_peak(col("peak"), col("aum"))).alias("path_drawdown"),
        max_by("aum", "date").alias("closing"),
    )
    user_window = monthly_window()
    is_consecutive = (
        calendar_months_between("month", lag("month").over(user_window)) == 1
    )
    growth = clipped_growth_rate(col("closing"), lag("closing").over(user_window))
    return monthly_df.withColumn(
        "growth_vs_prior_month", when(is_consecutive, growth)
    ).drop("closing")
