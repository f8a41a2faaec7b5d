"""Market benchmark returns, rolling statistics and the trading calendar derived from them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, col, lag, var_samp

from foliomill.domain import BENCHMARK_TICKER, DEFAULT_RISK_CONFIG, RiskConfig
from foliomill.functions.finance import simple_return
from foliomill.operators.rolling import rolling_stat
from foliomill.sources.scratch import lookup_table


def compute_benchmark_returns(
    bars: DataFrame, ticker: str = BENCHMARK_TICKER
) -> DataFrame:
    """Compute one ticker's close-to-close returns. Its first date has no return and is dropped."""
    previous_close = lag("close").over(Window.partitionBy("ticker").orderBy("date"))
    return (
        bars.filter(col("ticker") == ticker)
        .select("ticker", "date", "close")
        .withColumn("benchmark_return", simple_return(col("close"), previous_close))
        .dropna(subset="benchmark_return")
    )


def build_benchmark_series(
    bars: DataFrame,
    ticker: str = BENCHMARK_TICKER,
    terms: RiskConfig = DEFAULT_RISK_CONFIG,
) -> DataFrame:
    """Return ``date, close, benchmark_return`` with mean and sample variance over the beta window."""
    ticker_window = Window.partitionBy("ticker").orderBy("date")
    rolling_args = (
        col("benchmark_return"),
        ticker_window,
        terms.beta_window,
        terms.beta_min_returns,
    )
    return compute_benchmark_returns(bars, ticker).select(
        "date",
        "close",
        "benchmark_return",
        rolling_stat(avg, *rolling_args).alias("rolling_mean"),
        rolling_stat(var_samp, *rolling_args).alias("rolling_var"),
    )


def build_trading_calendar(
    bars: DataFrame,
    ticker: str = BENCHMARK_TICKER,
    terms: RiskConfig = DEFAULT_RISK_CONFIG,
) -> DataFrame:
    """Materialize the benchmark series as a lookup table for joining to daily rows.

    It has one row per trading day regardless of the number of users and tickers, so it passes the
    broadcast size check and the daily rows are never shuffled by date.
    """
    return lookup_table(build_benchmark_series(bars, ticker, terms).drop("close"))


def filter_to_trading_days(daily: DataFrame, calendar: DataFrame) -> DataFrame:
    """Keep only rows dated on a trading day and add that day's benchmark columns."""
    return daily.join(calendar, "date")


def attach_benchmark(daily: DataFrame, calendar: DataFrame) -> DataFrame:
    """Left-join the benchmark columns, which are null on non-trading days."""
    return daily.join(calendar, "date", "left")
