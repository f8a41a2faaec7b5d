"""Row-level finance formulas: returns, concentration, risk ratios and discounted fees."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide, when

from foliomill.domain import (
    DEPOSIT_THRESHOLD,
    DEFAULT_FEE_CONFIG,
    DEFAULT_RISK_CONFIG,
    FeeConfig,
    RiskConfig,
)
from foliomill.functions.bounds import clip_upper, clip, finite_or_null, clip_lower
from foliomill.functions.dates import is_weekend

# Lower bound for a standard deviation or variance used as a denominator.
MIN_DISPERSION = 1e-10


def simple_return(value: Column, previous: Column) -> Column:
    """Compute ``value / previous - 1``; null if ``previous`` is null or 0.

    Floating-point rounding matters at the deposit threshold: in doubles, 102 / 100 - 1 is above
    0.02 and (102 - 100) / 100 is not.
    """
    return try_divide(value, previous) - 1


def is_funded_from_zero(value: Column, previous: Column) -> Column:
    """Flag a balance that went from zero to positive, where the return is infinite and unusable."""
    return coalesce((previous == 0) & (value > 0), lit(False))


def deposit_flag(
    value: Column, previous: Column, threshold: float = DEPOSIT_THRESHOLD
) -> Column:
    """Flag a likely deposit: a return above ``threshold`` or funding from zero. Never null."""
    exceeds_threshold = simple_return(value, previous) > threshold
    return coalesce(exceeds_threshold, is_funded_from_zero(value, previous))


def excess_return(
    daily_return: Column, config: RiskConfig = DEFAULT_RISK_CONFIG
) -> Column:
    return daily_return - config.daily_risk_free_rate


def downside_return(value: Column, previous: Column) -> Column:
    """Compute the return capped at 0. Any gain gives 0, including funding from zero."""
    loss = clip_upper(simple_return(value, previous), 0)
    return when(is_funded_from_zero(value, previous), 0.0).otherwise(loss)


def clipped_growth_rate(end: Column, start: Column) -> Column:
    """Compute the relative change, clipped to [-1, 10] so near-empty accounts don't dominate."""
    return clip((end - start) / clip_lower(start, 1), -1, 10)


def drawdown_from_peak(peak: Column, value: Column) -> Column:
    """Compute the fractional decline from ``peak`` to ``value``, flooring the denominator at 1."""
    return (peak - value) / clip_lower(peak, 1)


def daily_hhi(num_positions: Column, top_holding_pct: Column) -> Column:
    """Compute the Herfindahl index, assuming all holdings but the largest are equally weighted."""
    top_weight = clip(top_holding_pct, 0, 1)
    remaining_hhi = (1 - top_weight) * (1 - top_weight) / (num_positions - 1)
    return when(num_positions <= 1, 1.0).otherwise(
        top_weight * top_weight + remaining_hhi
    )


def weekend_trades(date_col: Column, trades: Column) -> Column:
    return when(is_weekend(date_col), trades).otherwise(0)


def annualized_ratio(
    mean_return: Column, stddev: Column, config: RiskConfig = DEFAULT_RISK_CONFIG
) -> Column:
    """Compute the annualized excess return per unit of risk.

    This is the Sharpe ratio when ``stddev`` is taken over all returns, and the Sortino ratio when
    it is taken over the downside returns.
    """
    daily_ratio = excess_return(mean_return, config) / clip_lower(
        stddev, MIN_DISPERSION
    )
    return finite_or_null(daily_ratio * math.sqrt(config.trading_days_per_year))


def beta_from_moments(
    mean_product: Column,
    mean_return: Column,
    benchmark_mean: Column,
    benchmark_variance: Column,
    config: RiskConfig = DEFAULT_RISK_CONFIG,
) -> Column:
    """Compute beta as the population covariance with the benchmark over its sample variance.

    Because the two estimators differ, the benchmark's own beta over n rows is (n - 1) / n.
    """
    covariance = mean_product - mean_return * benchmark_mean
    beta = covariance / clip_lower(benchmark_variance, MIN_DISPERSION)
    return clip(beta, -config.beta_limit, config.beta_limit)


def discounted_fee(
    assets: Column, month_number: Column, config: FeeConfig = DEFAULT_FEE_CONFIG
) -> Column:
    """Compute the present value of the fee on ``assets`` earned in ``month_number`` (1-based)."""
    return (
        assets
        * config.monthly_fee
        / F.pow(1 + config.monthly_discount_rate, month_number)
    )
