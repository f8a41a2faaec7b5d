"""Monthly features, as aggregate expressions over snapshots grouped by account and month.

Any subset can go into a single ``agg``: Spark computes shared sums and means only once.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col, max_by, min_by, stddev_samp, when

from foliomill.functions import finance
from foliomill.functions.bounds import clip_upper, clip, clip_lower


def hhi() -> Column:
    """Mean daily Herfindahl index: 1 for a single holding, near 0 for many small ones."""
    return avg(finance.daily_hhi(col("num_positions"), col("top_holding_pct")))


def enp() -> Column:
    """Effective number of positions: the number of equally weighted holdings with the same HHI."""
    return clip_upper(1 / clip_lower(hhi(), 1e-6), 100)


def avg_aum() -> Column:
    """Mean assets under management."""
    return avg("aum")


def turnover_rate() -> Column:
    """Trades per unit of assets."""
    return clip(
        _sum_as_double(col("num_trades_today")) / clip_lower(avg_aum(), 1), 0, 100
    )


def cash_drag() -> Column:
    """Mean fraction of assets held as cash."""
    return avg("cash_pct")


def aum_growth_mom() -> Column:
    """AUM growth from the month's first snapshot to its last. The previous month is not used."""
    return finance.clipped_growth_rate(max_by("aum", "date"), min_by("aum", "date"))


def trade_frequency() -> Column:
    """Mean trades per observed day."""
    return avg("num_trades_today")


def weekend_trade_ratio() -> Column:
    """Fraction of trades made on Saturday or Sunday; 0 if there are no trades."""
    trades = col("num_trades_today")
    return _sum_as_double(finance.weekend_trades(col("date"), trades)) / clip_lower(
        _sum_as_double(trades), 1
    )


def drs() -> Column:
    """Drawdown reaction score, in [-1, 1]: positive if the user trades more after gains.

    This only approximates a correlation: it divides a population covariance by sample standard
    deviations, and each moment skips nulls independently. The score is null for a month in which
    an empty account is funded. Requires the columns from ``operators.signals.with_daily_signals``.
    """
    daily_return = col("daily_return")
    next_trades = col("next_trades")
    covariance = avg(daily_return * next_trades) - avg(daily_return) * avg(next_trades)
    stddev_product = clip_lower(
        stddev_samp(daily_return) * stddev_samp(next_trades), finance.MIN_DISPERSION
    )
    funded_from_zero = bool_or(
        finance.is_funded_from_zero(col("aum"), col("previous_aum"))
    )
    return when(~funded_from_zero, clip(covariance / stddev_product, -1, 1))


def max_drawdown(column: str = "aum") -> Column:
    """Monthly range as a fraction of the maximum, even if the minimum came before the maximum."""
    return finance.drawdown_from_peak(F.max(column), F.min(column))


def _sum_as_double(count: Column) -> Column:
    """Sum as doubles, so that an extreme count can't cause an integer overflow and fail the job."""
    return F.sum(count.cast("double"))
