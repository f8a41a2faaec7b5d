"""Daily and monthly account-level tables, derived only from account snapshots."""

from pyspark.sql import DataFrame, SparkSession

from foliomill.operators import behavior, matrix, portfolio, signals
from foliomill.operators.matrix import FEATURE_INPUTS
from foliomill.plans.inputs import InputTables

AUM_AND_TRADE_COLUMNS = ("aum", "num_trades_today")


def portfolio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly concentration, turnover, cash, growth and size features."""
    return portfolio.portfolio_features(
        InputTables(spark, data_dir).daily(*FEATURE_INPUTS)
    )


def behavioral_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly trade frequency, reaction to returns, deposit regularity and weekend trading."""
    return behavior.behavioral_features(
        InputTables(spark, data_dir).daily(*AUM_AND_TRADE_COLUMNS)
    )


def textbook_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reaction score, drawdown and monthly growth using their standard definitions."""
    return matrix.compute_reference_features(
        InputTables(spark, data_dir).daily(*AUM_AND_TRADE_COLUMNS)
    )


def daily_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily return, deposit flag, next-day trades, weekend trades and concentration."""
    return signals.daily_signals(InputTables(spark, data_dir).daily(*FEATURE_INPUTS))


def deposit_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each inferred deposit with the interval since the previous one."""
    return signals.deposit_intervals(InputTables(spark, data_dir).daily("aum"))


def deposit_regularity_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute deposit regularity as of each month end, for use as a predictor without leakage."""
    return behavior.compute_deposit_regularity_to_date(
        InputTables(spark, data_dir).daily("aum")
    )


def aum_growth_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each month's change in AUM into inferred deposits and the residual."""
    return portfolio.growth_decomposition(InputTables(spark, data_dir).daily("aum"))


def drawdown_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each drawdown from the running peak, with its depth, recovery and trading activity."""
    return portfolio.drawdown_episodes(
        InputTables(spark, data_dir).daily(*AUM_AND_TRADE_COLUMNS)
    )
