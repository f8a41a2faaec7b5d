"""Asset class returns and account exposure to each asset class."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, datediff, lag, product, when

from foliomill.functions.finance import simple_return
from foliomill.functions.statistics import pearson_correlation, regression_slope
from foliomill.operators.signals import daily_window, cumulative_frame
from foliomill.sources.scratch import lookup_table
from foliomill.sources.tables import MARKET

MIN_EXPOSURE_DAYS = 20


def compute_asset_class_returns(bars: DataFrame, universe: DataFrame) -> DataFrame:
    """Compute each asset class's equal-weighted daily return and growth index (base 1).

    The first bar after a trading halt has no return, since the move didn't happen on that day.
    """
    ticker_window = daily_window("ticker")
    within_max_gap = (
        datediff("date", lag("date").over(ticker_window)) <= MARKET.max_gap_days
    )
    ticker_return = simple_return(col("close"), lag("close").over(ticker_window))
    class_returns = (
        bars.withColumn("gain", when(within_max_gap, ticker_return))
        .dropna(subset="gain")
        .join(universe.select("ticker", "asset_class"), "ticker")
        .groupBy("asset_class", "date")
        .agg(count("*").alias("n_tickers"), avg("gain").alias("class_return"))
    )
    growth_index = product(1 + col("class_return")).over(
        cumulative_frame(daily_window("asset_class"))
    )
    return class_returns.withColumn("growth_index", growth_index)


def compute_asset_class_betas(
    returns: DataFrame, class_returns: DataFrame, min_days: int = MIN_EXPOSURE_DAYS
) -> DataFrame:
    """Compute the beta and correlation of each user's ``daily_return`` against each asset class.

    The class returns have only one row per class and day, so the join and partial aggregation run
    without shuffling the user rows.
    """
    lookup_df = lookup_table(
        class_returns.select("date", "asset_class", "class_return")
    )
    class_return = col("class_return")
    user_return = col("daily_return")
    return (
        returns.dropna(subset="daily_return")
        .join(lookup_df, "date")
        .groupBy("user_id", "asset_class")
        .agg(
            count("*").alias("n_days"),
            regression_slope(class_return, user_return).alias("beta"),
            pearson_correlation(class_return, user_return).alias("correlation"),
        )
        .filter(col("n_days") >= min_days)
    )
