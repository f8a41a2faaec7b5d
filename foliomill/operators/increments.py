"""Monthly summaries for updating features incrementally, without reading full histories.

A month's features look ahead one row and look back one window of trading rows. Only
``deposit_regularity`` spans the full history, and it can be rebuilt from a few sums per month.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    greatest,
    lit,
    min_by,
    when,
    zeroifnull,
)

from foliomill.domain import (
    FEATURES,
    PREDICTORS,
    DEFAULT_RISK_CONFIG,
    USER_MONTH_KEY,
    RiskConfig,
)
from foliomill.functions.reshape import named
from foliomill.operators.behavior import (
    behavior_aggregates,
    with_behavior_inputs,
    with_deposit_regularity,
)
from foliomill.operators.portfolio import portfolio_aggregates
from foliomill.operators.risk import aggregate_monthly_with_risk
from foliomill.operators.signals import preceding_rows_frame, monthly_window

# Statistics stored in a summary alongside its features. Deposit positions are row offsets within
# the month, and the gap statistics only cover gaps between two deposits in the same month.
SUMMARY_STAT_COLUMNS = {
    "first_date": "date",
    "n_rows": "bigint",
    "trading_rows": "bigint",
    "first_deposit": "int",
    "last_deposit": "int",
    "gap_count": "bigint",
    "gap_sum": "bigint",
    "gap_squares": "bigint",
}


def build_monthly_summaries(
    daily: DataFrame, calendar: DataFrame, config: RiskConfig = DEFAULT_RISK_CONFIG
) -> DataFrame:
    """Compute ``SUMMARY_STAT_COLUMNS`` and all features but ``deposit_regularity`` per user-month."""
    deposit_row = when(col("is_deposit"), col("row"))
    aggregates = portfolio_aggregates() | behavior_aggregates()
    cross_month_gap = zeroifnull(min_by("gap_rows", deposit_row)).cast("bigint")
    aggregates |= {
        "first_date": F.min("date"),
        "n_rows": count("*"),
        "trading_rows": count("benchmark_return"),
        "first_deposit": F.min(deposit_row) - F.min("row"),
        "last_deposit": F.max(deposit_row) - F.min("row"),
        "gap_count": greatest(count(deposit_row) - 1, lit(0)),
        "gap_sum": zeroifnull(aggregates["gap_sum"]) - cross_month_gap,
        "gap_squares": zeroifnull(aggregates["gap_squares"])
        - cross_month_gap * cross_month_gap,
    }
    monthly_df = aggregate_monthly_with_risk(
        with_behavior_inputs(daily), calendar, aggregates, config
    )
    return monthly_df.select(*USER_MONTH_KEY, *PREDICTORS, *SUMMARY_STAT_COLUMNS)


def compute_features_from_summaries(summaries: DataFrame) -> DataFrame:
    """Compute all fourteen features from summaries that cover each user's full history."""
    preceding_months = preceding_rows_frame(monthly_window())
    previous_deposit_row = F.max(col("offset") + col("last_deposit")).over(
        preceding_months
    )
    cross_month_gap = zeroifnull(col("entering"))
    gap_columns = {
        "gap_count": col("gap_count") + col("entering").isNotNull().cast("int"),
        "gap_sum": col("gap_sum") + cross_month_gap,
        "gap_squares": col("gap_squares") + cross_month_gap * cross_month_gap,
    }
    monthly_df = (
        summaries.withColumn(
            "offset", zeroifnull(F.sum("n_rows").over(preceding_months))
        )
        .withColumn(
            "entering", col("offset") + col("first_deposit") - previous_deposit_row
        )
        .withColumns(gap_columns)
    )
    return with_deposit_regularity(monthly_df).select(*USER_MONTH_KEY, *FEATURES)


def find_months_to_recompute(
    summaries: DataFrame,
    changes: DataFrame,
    config: RiskConfig = DEFAULT_RISK_CONFIG,
    **extra_aggregates: Column
) -> DataFrame:
    """Return the ``stale`` user-months and the earlier months that their lookback windows need.

    ``changes`` holds the earliest ``changed`` date for each affected user and month. The month of
    the row preceding a user's earliest change is stale, as are all later months. The lookback is
    measured in trading rows, so it stays correct across gaps of any length. ``extra_aggregates``
    adds named aggregates over each month's summary and changes.
    """
    user_window = Window.partitionBy("user_id")
    month_before_change = when(col("first_date") < col("changed"), col("month"))
    is_stale = coalesce(
        col("month") >= F.max(month_before_change).over(user_window), lit(True)
    )
    lookback_rows = when(~col("stale"), col("trading_rows"))
    covered_rows = zeroifnull(
        F.sum(lookback_rows).over(
            preceding_rows_frame(user_window.orderBy(desc("month")))
        )
    )
    return (
        summaries.unionByName(changes, allowMissingColumns=True)
        .withColumn("changed", F.min("changed").over(user_window))
        .dropna(subset="changed")
        .withColumn("stale", is_stale)
        .withColumn("covered", covered_rows)
        .filter(col("covered") < max(config.ratio_window, config.beta_window))
        .groupBy(*USER_MONTH_KEY)
        .agg(F.max("stale").alias("stale"), *named(extra_aggregates))
    )
