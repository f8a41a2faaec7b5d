"""Portfolio metrics: account size, concentration, growth and drawdowns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lead,
    max_by,
    min_by,
    struct,
    try_sum,
    when,
)

from foliomill.functions import monthly
from foliomill.functions.reshape import named
from foliomill.operators.signals import (
    by_month,
    daily_window,
    cumulative_frame,
    with_daily_returns,
)


def portfolio_aggregates() -> dict[str, Column]:
    return {
        "hhi": monthly.hhi(),
        "enp": monthly.enp(),
        "turnover_rate": monthly.turnover_rate(),
        "cash_drag": monthly.cash_drag(),
        "aum_growth_mom": monthly.aum_growth_mom(),
        "avg_aum": monthly.avg_aum(),
    }


def portfolio_features(daily_df: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Compute the six portfolio features and any ``extra_aggs`` per user and month."""
    return by_month(daily_df).agg(*named(portfolio_aggregates() | extra_aggs))


def compute_monthly_avg_aum(daily_df: DataFrame) -> DataFrame:
    """Return ``user_id, month, avg_aum``. The balance is the only measure required."""
    return by_month(daily_df).agg(monthly.avg_aum().alias("avg_aum"))


def growth_decomposition(daily_df: DataFrame) -> DataFrame:
    """Split each month's change in AUM into inferred deposits and all other changes.

    The opening balance is the user's last balance before the month, so consecutive months reconcile.
    """
    opening_aum = coalesce("previous_aum", "aum")
    aum_change = col("aum") - opening_aum
    is_deposit = col("is_deposit")
    return by_month(with_daily_returns(daily_df)).agg(
        min_by(opening_aum, "date").alias("opening_aum"),
        max_by("aum", "date").alias("closing_aum"),
        count_if(is_deposit).alias("n_deposits"),
        F.sum(when(is_deposit, aum_change).otherwise(0.0)).alias("deposit_growth"),
        F.sum(when(is_deposit, 0.0).otherwise(aum_change)).alias("return_growth"),
    )


def drawdown_episodes(daily_df: DataFrame) -> DataFrame:
    """Return one row per run of consecutive days on which a balance is below its running peak.

    Matching the peak counts as a recovery. ``recovery_date`` is null for an ongoing drawdown.
    """
    user_window = daily_window()
    aum, peak = col("aum"), col("peak_aum")
    date_if_at_peak = when(aum >= peak, col("date"))
    window_cols = {
        "peak_aum": F.max(aum).over(cumulative_frame(user_window)),
        "next_date": lead("date").over(user_window),
    }
    drawdown_df = (
        daily_df.withColumns(window_cols)
        .withColumn(
            "peak_date", F.max(date_if_at_peak).over(cumulative_frame(user_window))
        )
        .filter(aum < peak)
    )
    trough = F.min(struct("aum", "date"))
    return drawdown_df.groupBy("user_id", "peak_date", "peak_aum").agg(
        trough["date"].alias("trough_date"),
        trough["aum"].alias("trough_aum"),
        ((peak - trough["aum"]) / peak).alias("depth"),
        max_by("next_date", "date").alias("recovery_date"),
        count("*").alias("n_days"),
        try_sum("num_trades_today").alias("n_trades"),
    )
