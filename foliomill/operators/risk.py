"""Risk metrics: Sharpe, Sortino and benchmark beta, per trading day or at month end.

Returns are computed between consecutive trading days, so Monday's return spans the weekend.
``calendar_df`` is the output of ``benchmark.build_trading_calendar``.
"""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    explode_outer,
    expr,
    first,
    inline_outer,
    lag,
    last,
    least,
    lit,
    max_by,
    row_number,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from foliomill.domain import DEFAULT_RISK_CONFIG, RiskConfig
from foliomill.functions import finance, monthly
from foliomill.functions.reshape import named
from foliomill.operators.benchmark import attach_benchmark, filter_to_trading_days
from foliomill.operators.rolling import MOMENT_AGGREGATES, with_rolling_moments
from foliomill.operators.signals import (
    by_month,
    daily_window,
    preceding_rows_frame,
    cumulative_frame,
)

MAX_DAYS_PER_MONTH = 31


def trading_day_returns(
    daily_df: DataFrame,
    calendar_df: DataFrame,
    config: RiskConfig = DEFAULT_RISK_CONFIG,
) -> DataFrame:
    """Filter to trading days and add the simple, excess, downside and benchmark returns."""
    aum = col("aum")
    previous_aum = col("previous_aum")
    daily_return = finance.simple_return(aum, previous_aum)
    return_cols = {
        "daily_return": daily_return,
        "excess_return": finance.excess_return(daily_return, config),
        "downside_return": finance.downside_return(aum, previous_aum),
    }
    return (
        filter_to_trading_days(daily_df, calendar_df)
        .withColumn("previous_aum", lag(aum).over(daily_window()))
        .withColumns(return_cols)
    )


def rolling_sharpe_sortino(
    returns_df: DataFrame, config: RiskConfig = DEFAULT_RISK_CONFIG
) -> DataFrame:
    """Compute both ratios and their observation count for each row of ``trading_day_returns``."""
    columns = ["daily_return", "downside_return"]
    count = col("daily_return_n")
    mean = col("daily_return_mean")
    sharpe, sortino = (
        finance.annualized_ratio(mean, col(f"{c}_sd"), config) for c in columns
    )
    has_min_returns = count >= config.ratio_min_returns
    return with_rolling_moments(
        returns_df, "user_id", config.ratio_window, columns
    ).select(
        "user_id",
        "date",
        count.alias("n_returns"),
        when(has_min_returns, sharpe).alias("sharpe_ratio"),
        when(has_min_returns, sortino).alias("sortino_ratio"),
    )


def rolling_beta(
    returns_df: DataFrame, config: RiskConfig = DEFAULT_RISK_CONFIG
) -> DataFrame:
    """Compute beta and its observation count for each row of ``trading_day_returns``.

    The benchmark's mean and variance use its own trailing window, even if the user has fewer rows.
    """
    products_df = returns_df.withColumn(
        "product", col("daily_return") * col("benchmark_return")
    )
    moments_df = with_rolling_moments(
        products_df, "user_id", config.beta_window, ["daily_return", "product"]
    )
    beta_inputs = map(
        col, ["product_mean", "daily_return_mean", "rolling_mean", "rolling_var"]
    )
    has_min_returns = col("daily_return_n") >= config.beta_min_returns
    return moments_df.select(
        "user_id",
        "date",
        col("daily_return_n").alias("n_returns"),
        when(has_min_returns, finance.beta_from_moments(*beta_inputs, config)).alias(
            "portfolio_beta"
        ),
    )


def latest_risk(
    returns_df: DataFrame,
    config: RiskConfig = DEFAULT_RISK_CONFIG,
    **extra_aggs: Column,
) -> DataFrame:
    """Return the ``date``, Sharpe, Sortino and beta of each user's last ``trading_day_returns`` row.

    Additional aggregates can be passed as keyword arguments. They may reference ``age``, a row's
    offset from the user's latest row.
    """
    latest_first_window = Window.partitionBy("user_id").orderBy(desc("date"))
    recency_cols = {
        "age": row_number().over(latest_first_window) - 1,
        "last_gain": first("gain").over(cumulative_frame(latest_first_window)),
    }
    age = col("age")
    benchmark_moments = max_by("rolling_mean", "date"), max_by("rolling_var", "date")
    return (
        returns_df.withColumnsRenamed(
            {"daily_return": "gain", "downside_return": "loss"}
        )
        .withColumns(recency_cols | _single_row_moments())
        .groupBy("user_id")
        .agg(
            F.max("date").alias("date"),
            *named(
                _risk_metric_aggregates(age, age, *benchmark_moments, config)
                | extra_aggs
            ),
        )
    )


def compute_risk_features(
    daily_df: DataFrame,
    calendar_df: DataFrame,
    config: RiskConfig = DEFAULT_RISK_CONFIG,
    entity_col: str = "user_id",
    value_col: str = "aum",
) -> DataFrame:
    """Compute the four risk features of any daily series for each month with a trading day."""
    return aggregate_monthly_with_risk(
        daily_df, calendar_df, {}, config, entity_col, value_col
    ).dropna(subset="max_drawdown")


def aggregate_monthly_with_risk(
    daily_df: DataFrame,
    calendar_df: DataFrame,
    aggregates: Mapping[str, Column],
    config: RiskConfig = DEFAULT_RISK_CONFIG,
    entity_col: str = "user_id",
    value_col: str = "aum",
) -> DataFrame:
    """Return one row per entity and month with ``aggregates`` and the four risk features.

    Each rolling metric takes its latest non-null value in the month. Only that window is evaluated,
    rather than one per day: observation counts locate its end row, and the pre-aggregated moments
    of the months it covers are merged. Only months split by a window boundary are expanded into
    individual returns. All four features are null in a month without a trading day. The whole
    computation needs a single shuffle by entity.
    """
    entity_window = daily_window(entity_col)
    returns_df = _with_trading_returns(
        attach_benchmark(daily_df, calendar_df), entity_window, col(value_col)
    )
    returns_df = returns_df.withColumns(
        {
            "ratio_end": _row_number_if_min_returns(
                entity_window, config.ratio_window, config.ratio_min_returns
            ),
            "beta_end": _row_number_if_min_returns(
                entity_window, config.beta_window, config.beta_min_returns
            ),
        }
    )

    trading_row = col("trading_row")
    observation = struct("trading_row", "gain", "loss", "benchmark_return")
    passthrough_aggs = {
        **aggregates,
        "max_drawdown": when(F.max(trading_row) > 0, monthly.max_drawdown(value_col)),
    }
    partial_aggs = {
        "first_row": F.min(trading_row),
        "last_row": F.max(trading_row),
        "returns": collect_list(when(col("loss").isNotNull(), observation)),
    }
    monthly_df = by_month(returns_df, entity_col).agg(
        *named(passthrough_aggs),
        F.max(trading_row).alias("last_row"),
        F.max("ratio_end").alias("ratio_end"),
        F.max("beta_end").alias("beta_end"),
        max_by("rolling_mean", "beta_end").alias("rolling_mean"),
        max_by("rolling_var", "beta_end").alias("rolling_var"),
        max_by("gain", "ratio_end").alias("last_gain"),
        struct(*named(partial_aggs | _aggregate_moments())).alias("lead"),
    )

    metrics = _risk_metric_aggregates(
        col("ratio_end") - trading_row,
        col("beta_end") - trading_row,
        F.max("rolling_mean"),
        F.max("rolling_var"),
        config,
    )
    # Month-level columns are repeated on every partial; max is the cheapest way to collapse them.
    return (
        _build_window_partials(monthly_df, entity_col, config)
        .groupBy(entity_col, "month")
        .agg(*[F.max(name).alias(name) for name in passthrough_aggs], *named(metrics))
    )


def _build_window_partials(
    monthly_df: DataFrame, entity_col: str, config: RiskConfig
) -> DataFrame:
    """Expand each month's lookback into partial moments that never straddle a window boundary.

    A partial covers a whole month or a single return, and is positioned by its last ``trading_row``.
    """
    lookback_rows = max(config.ratio_window, config.beta_window) + MAX_DAYS_PER_MONTH
    lookback_window = (
        Window.partitionBy(entity_col)
        .orderBy("last_row")
        .rangeBetween(-lookback_rows, 0)
    )
    month_partial = col("lead")
    trading_row = col("trading_row")
    window_sizes = {"ratio_end": config.ratio_window, "beta_end": config.beta_window}
    boundaries = [
        col(end_col) - offset
        for end_col, size in window_sizes.items()
        for offset in (0, size)
    ]
    spans_boundary = reduce(
        or_,
        [
            boundary.between(month_partial["first_row"], month_partial["last_row"] - 1)
            for boundary in boundaries
        ],
    )
    moments = {
        name: when(trading_row.isNull(), month_partial[name]).otherwise(row_moment)
        for name, row_moment in _single_row_moments().items()
    }
    return (
        monthly_df.withColumn("lead", collect_list(month_partial).over(lookback_window))
        .withColumn("lead", explode_outer(month_partial))
        .select("*", inline_outer(when(spans_boundary, month_partial["returns"])))
        .withColumns(
            moments | {"trading_row": coalesce(trading_row, month_partial["last_row"])}
        )
    )


def _aggregate_moments() -> dict[str, Column]:
    """Return aggregate expressions for the moments that the risk metrics require."""
    moments = {
        f"{name}_{moment}": agg_fn(name)
        for name in ("gain", "loss")
        for moment, agg_fn in MOMENT_AGGREGATES.items()
    }
    return moments | {"products": F.sum(col("gain") * col("benchmark_return"))}


def _single_row_moments() -> dict[str, Column]:
    """Return the moments of ``_aggregate_moments`` for a single row's return."""
    moments = {"products": col("gain") * col("benchmark_return")}
    for name in ("gain", "loss"):
        n = col(name).isNotNull().cast("long")
        moments |= {f"{name}_n": n, f"{name}_mean": col(name), f"{name}_var": lit(0.0)}
    return moments


def _with_trading_returns(
    daily_df: DataFrame, entity_window: WindowSpec, value: Column
) -> DataFrame:
    """Add a row number, ``gain`` and ``loss`` to trading-day rows; other rows get nulls."""
    is_trading_day = col("benchmark_return").isNotNull()
    previous_value = last(when(is_trading_day, value), ignorenulls=True).over(
        preceding_rows_frame(entity_window)
    )
    window_cols = {
        "trading_row": when(
            is_trading_day,
            F.count("benchmark_return").over(cumulative_frame(entity_window)),
        ),
        "last_traded": when(is_trading_day, previous_value),
    }
    return_cols = {
        "gain": finance.simple_return(value, col("last_traded")),
        "loss": finance.downside_return(value, col("last_traded")),
    }
    return daily_df.withColumns(window_cols).withColumns(return_cols)


def _row_number_if_min_returns(
    entity_window: WindowSpec, window_size: int, min_returns: int
) -> Column:
    """Return ``trading_row`` if the window ending there has at least ``min_returns``, else null.

    This holds when the oldest of the last ``min_returns`` non-null returns, including the current
    row's, is still inside the window.
    """

    def lagged_return_row(offset: int) -> Column:
        return expr(f"lag(nvl2(gain, trading_row, NULL), {offset}) IGNORE NULLS").over(
            entity_window
        )

    including_current = lagged_return_row(min_returns - 1)
    excluding_current = lagged_return_row(min_returns)
    oldest_row = when(col("gain").isNotNull(), including_current).otherwise(
        excluding_current
    )
    return when(col("trading_row") - oldest_row < window_size, col("trading_row"))


def _risk_metric_aggregates(
    ratio_offset: Column,
    beta_offset: Column,
    benchmark_mean: Column,
    benchmark_variance: Column,
    config: RiskConfig,
) -> dict[str, Column]:
    """Build Sharpe, Sortino and beta aggregates from partials and their offsets from window ends."""
    in_ratio_window = ratio_offset.between(0, config.ratio_window - 1)
    last_return = zeroifnull("last_gain")
    n, mean, return_sd = _pooled_stats("gain", in_ratio_window, last_return)
    _, _, downside_sd = _pooled_stats(
        "loss", in_ratio_window, least(last_return, lit(0.0))
    )
    mean = when(n >= config.ratio_min_returns, mean)

    in_beta_window = beta_offset.between(0, config.beta_window - 1)
    n_beta, beta_mean, _ = _pooled_stats("gain", in_beta_window, last_return)
    beta_mean = when(n_beta >= config.beta_min_returns, beta_mean)
    mean_product = try_divide(F.sum(when(in_beta_window, col("products"))), n_beta)
    return {
        "sharpe_ratio": finance.annualized_ratio(mean, return_sd, config),
        "sortino_ratio": finance.annualized_ratio(mean, downside_sd, config),
        "portfolio_beta": finance.beta_from_moments(
            mean_product, beta_mean, benchmark_mean, benchmark_variance, config
        ),
    }


def _pooled_stats(
    name: str, in_window: Column, center: Column
) -> tuple[Column, Column, Column]:
    """Aggregate the partials matching ``in_window`` into a count, mean and sample standard deviation.

    Squares are taken about ``center``, one of the observed values, to avoid catastrophic
    cancellation when the variance is small.
    """
    n, mean, variance = (col(f"{name}_{moment}") for moment in MOMENT_AGGREGATES)
    centered_mean = mean - center
    count, total, centered_sum, sum_squares = (
        F.sum(when(in_window, n * term))
        for term in (1, mean, centered_mean, variance + centered_mean * centered_mean)
    )
    sample_variance = when(
        count > 1, (sum_squares - centered_sum * (centered_sum / count)) / (count - 1)
    )
    return count, try_divide(total, count), sqrt(F.abs(sample_variance))
