"""Daily account signals: returns, next-day trades and inferred deposits.

"Previous" and "next" always mean the user's adjacent rows, across month boundaries and date gaps.
"""

from pyspark.sql import DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql.functions import col, datediff, lag, last, lead, row_number, when

from foliomill.domain import DEPOSIT_THRESHOLD
from foliomill.functions import finance
from foliomill.functions.dates import truncate_to_month


def daily_window(entity: str = "user_id") -> WindowSpec:
    return Window.partitionBy(entity).orderBy("date")


def monthly_window() -> WindowSpec:
    return Window.partitionBy("user_id").orderBy("month")


def preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def by_month(daily: DataFrame, entity: str = "user_id") -> GroupedData:
    """Group by entity and month. Needs no extra shuffle after a window partitioned by entity."""
    return daily.groupBy(entity, truncate_to_month("date").alias("month"))


def with_daily_returns(
    daily: DataFrame, threshold: float = DEPOSIT_THRESHOLD
) -> DataFrame:
    """Add ``previous_date``, ``previous_aum``, ``daily_return``, ``is_deposit`` and ``row``."""
    window = daily_window()
    aum = col("aum")
    previous_aum = col("previous_aum")
    window_columns = {
        "row": row_number().over(window),
        "previous_date": lag("date").over(window),
        "previous_aum": lag("aum").over(window),
    }
    derived_columns = {
        "daily_return": finance.simple_return(aum, previous_aum),
        "is_deposit": finance.deposit_flag(aum, previous_aum, threshold),
    }
    return daily.withColumns(window_columns).withColumns(derived_columns)


def with_daily_signals(daily: DataFrame) -> DataFrame:
    """Add the columns of ``with_daily_returns`` and ``next_trades``, the next row's trade count."""
    next_trades = lead("num_trades_today").over(daily_window())
    return with_daily_returns(daily.withColumn("next_trades", next_trades))


def with_deposit_gaps(returns: DataFrame) -> DataFrame:
    """Add ``gap_rows``, the row count since the previous deposit, to each deposit after the first."""
    deposit_row = when(col("is_deposit"), col("row"))
    previous_deposit_row = last(deposit_row, ignorenulls=True).over(
        preceding_rows_frame(daily_window())
    )
    return returns.withColumn("gap_rows", deposit_row - previous_deposit_row)


def daily_signals(daily: DataFrame) -> DataFrame:
    """Compute the daily return, deposit flag, next-day trades, weekend trades and concentration."""
    return with_daily_signals(daily).select(
        "user_id",
        "date",
        "daily_return",
        "is_deposit",
        "next_trades",
        finance.weekend_trades(col("date"), col("num_trades_today")).alias(
            "weekend_trades"
        ),
        finance.daily_hhi(col("num_positions"), col("top_holding_pct")).alias(
            "daily_hhi"
        ),
    )


def deposits(daily: DataFrame) -> DataFrame:
    """Return the rows of ``with_daily_returns`` that are flagged as deposits."""
    return with_daily_returns(daily).filter("is_deposit")


def deposit_intervals(daily: DataFrame) -> DataFrame:
    """Return each deposit's sequence number, amount and gap since the last one, in rows and days."""
    window = daily_window()
    return deposits(daily).select(
        "user_id",
        "date",
        row_number().over(window).alias("deposit_number"),
        (col("aum") - col("previous_aum")).alias("amount"),
        (col("row") - lag("row").over(window)).alias("gap_rows"),
        datediff("date", lag("date").over(window)).alias("gap_days"),
    )
