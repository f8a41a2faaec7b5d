"""Behavioral features: trading activity, reactions to gains and losses, and deposit patterns."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, sqrt, try_sum, when

from foliomill.domain import BEHAVIOR_FEATURES, USER_MONTH_KEY
from foliomill.functions import monthly
from foliomill.functions.reshape import named
from foliomill.operators.signals import (
    by_month,
    preceding_rows_frame,
    monthly_window,
    cumulative_frame,
    with_daily_returns,
    with_daily_signals,
    with_deposit_gaps,
)

# A longer gap between trades ends a trading spell. No gap within a calendar month can exceed this.
INACTIVITY_DAYS = 30


def with_behavior_inputs(daily: DataFrame) -> DataFrame:
    """Add the daily columns that ``behavior_aggregates`` reads."""
    return with_deposit_gaps(with_daily_signals(daily))


def behavior_aggregates() -> dict[str, Column]:
    """Return aggregates for the monthly behavioral features and ``deposit_regularity`` inputs."""
    return {
        "trade_frequency": monthly.trade_frequency(),
        "drs": monthly.drs(),
        "weekend_trade_ratio": monthly.weekend_trade_ratio(),
        **_gap_aggregates(),
    }


def deposit_regularity(window: WindowSpec) -> Column:
    """Population standard deviation of the rows between deposits; null below three deposits.

    It is put together from monthly sums over the frame ``months``. They are integers, so the
    variance is exact.
    """
    n, total, sum_squares = (F.sum(name).over(window) for name in _gap_aggregates())
    return when(n >= 2, sqrt(n * sum_squares - total * total) / n)


def with_deposit_regularity(monthly_df: DataFrame) -> DataFrame:
    """Add ``deposit_regularity`` to each month from the user's full history, later months included."""
    user_window = Window.partitionBy("user_id")
    return monthly_df.withColumn("deposit_regularity", deposit_regularity(user_window))


def behavioral_features(daily: DataFrame) -> DataFrame:
    """Compute the four behavioral features per user and month."""
    monthly_df = by_month(with_behavior_inputs(daily)).agg(
        *named(behavior_aggregates())
    )
    return with_deposit_regularity(monthly_df).select(
        *USER_MONTH_KEY, *BEHAVIOR_FEATURES
    )


def compute_deposit_regularity_to_date(daily: DataFrame) -> DataFrame:
    """Compute the point-in-time deposit count and regularity as of each month end."""
    monthly_df = by_month(with_deposit_gaps(with_daily_returns(daily))).agg(
        count_if("is_deposit").alias("deposits"), *named(_gap_aggregates())
    )
    cumulative_window = cumulative_frame(monthly_window())
    return monthly_df.select(
        *USER_MONTH_KEY,
        F.sum("deposits").over(cumulative_window).alias("n_deposits"),
        deposit_regularity(cumulative_window).alias("regularity_to_date"),
    )


def aggregate_monthly_trading(daily: DataFrame) -> DataFrame:
    """Aggregate trade dates, trade counts and the last snapshot date per user and month."""
    trade_date = when(col("num_trades_today") > 0, col("date"))
    return by_month(daily).agg(
        F.min(trade_date).alias("first_trade"),
        F.max(trade_date).alias("last_trade"),
        count(trade_date).alias("trade_days"),
        try_sum("num_trades_today").alias("n_trades"),
        F.max("date").alias("last_seen"),
    )


def trading_spells(monthly_trading: DataFrame) -> DataFrame:
    """Sessionize the output of ``aggregate_monthly_trading`` into spells with no gap over 30 days.

    A spell can't break within a month, so monthly rows give the same spells as daily rows.
    ``went_quiet`` is true if the account has a snapshot over 30 days after the spell's last trade.
    """
    user_window = monthly_window()
    gap_days = datediff(
        "first_trade", F.max("last_trade").over(preceding_rows_frame(user_window))
    )
    window_columns = {
        "pause": gap_days,
        "last_seen": F.max("last_seen").over(Window.partitionBy("user_id")),
    }
    return (
        monthly_trading.withColumns(window_columns)
        .filter(col("trade_days") > 0)
        .withColumn(
            "spell",
            count_if(col("pause") > INACTIVITY_DAYS).over(
                cumulative_frame(user_window)
            ),
        )
        .groupBy("user_id", "spell")
        .agg(
            F.min("first_trade").alias("first_trade"),
            F.max("last_trade").alias("last_trade"),
            F.sum("trade_days").alias("trade_days"),
            try_sum("n_trades").alias("n_trades"),
            (datediff(F.max("last_seen"), F.max("last_trade")) > INACTIVITY_DAYS).alias(
                "went_quiet"
            ),
        )
        .drop("spell")
    )


def _gap_aggregates() -> dict[str, Column]:
    gap = col("gap_rows").cast("bigint")
    return {
        "gap_count": count(gap),
        "gap_sum": F.sum(gap),
        "gap_squares": F.sum(gap * gap),
    }
