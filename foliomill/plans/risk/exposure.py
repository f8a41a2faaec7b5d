"""Return and risk metrics relative to the benchmark and the asset classes."""

from pyspark.sql import DataFrame, SparkSession

from foliomill.domain import (
    DEFAULT_RISK_CONFIG,
    RISK_FEATURES,
    USER_MONTH_KEY,
    RiskConfig,
)
from foliomill.operators import asset_classes, benchmark, risk
from foliomill.plans.inputs import InputTables
from foliomill.sources.universe import read_universe


def benchmark_series(
    spark: SparkSession, data_dir: str, terms: RiskConfig = DEFAULT_RISK_CONFIG
) -> DataFrame:
    """Compute the benchmark's daily returns with their rolling mean and variance."""
    return benchmark.build_benchmark_series(
        InputTables(spark, data_dir).closes(), terms=terms
    )


def trading_day_returns(
    spark: SparkSession, data_dir: str, terms: RiskConfig = DEFAULT_RISK_CONFIG
) -> DataFrame:
    """Compute daily, excess and downside returns per account and trading day."""
    return _load_trading_day_returns(spark, data_dir, terms).select(
        "user_id",
        "date",
        "daily_return",
        "excess_return",
        "downside_return",
        "benchmark_return",
    )


def rolling_sharpe_sortino(
    spark: SparkSession, data_dir: str, terms: RiskConfig = DEFAULT_RISK_CONFIG
) -> DataFrame:
    """Compute annualised rolling Sharpe and Sortino ratios per account and trading day."""
    return risk.rolling_sharpe_sortino(
        _load_trading_day_returns(spark, data_dir, terms), terms
    )


def rolling_beta(
    spark: SparkSession, data_dir: str, terms: RiskConfig = DEFAULT_RISK_CONFIG
) -> DataFrame:
    """Compute rolling beta against the benchmark per account and trading day."""
    return risk.rolling_beta(_load_trading_day_returns(spark, data_dir, terms), terms)


def risk_features(
    spark: SparkSession, data_dir: str, terms: RiskConfig = DEFAULT_RISK_CONFIG
) -> DataFrame:
    """Compute each account's month-end Sharpe, Sortino and beta, and its monthly drawdown."""
    inputs = InputTables(spark, data_dir, terms)
    features_df = risk.compute_risk_features(
        inputs.daily("aum"), inputs.calendar(), terms
    )
    return features_df.select(*USER_MONTH_KEY, *RISK_FEATURES)


def ticker_risk_metrics(
    spark: SparkSession, data_dir: str, terms: RiskConfig = DEFAULT_RISK_CONFIG
) -> DataFrame:
    """Compute month-end Sharpe, Sortino, beta and drawdown per ticker, the same way as for accounts."""
    inputs = InputTables(spark, data_dir, terms)
    return (
        risk.compute_risk_features(
            inputs.closes(), inputs.calendar(), terms, "ticker", "close"
        )
        .select("ticker", "month", *RISK_FEATURES)
        .withColumnRenamed("portfolio_beta", "beta")
    )


def asset_class_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the equal-weighted daily return and growth index of each asset class."""
    universe_df = read_universe(spark, data_dir)
    return asset_classes.compute_asset_class_returns(
        InputTables(spark, data_dir).closes(), universe_df
    )


def asset_class_betas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's beta and correlation with each asset class over its full history."""
    class_returns_df = asset_class_returns(spark, data_dir)
    return asset_classes.compute_asset_class_betas(
        _load_trading_day_returns(spark, data_dir, DEFAULT_RISK_CONFIG),
        class_returns_df,
    )


def _load_trading_day_returns(
    spark: SparkSession, data_dir: str, terms: RiskConfig
) -> DataFrame:
    inputs = InputTables(spark, data_dir, terms)
    return risk.trading_day_returns(inputs.daily("aum"), inputs.calendar(), terms)
