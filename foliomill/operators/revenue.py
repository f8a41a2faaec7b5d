"""Realized fee revenue from accounts. ``assets_df`` holds ``avg_aum`` per user and month."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    try_divide,
    when,
)

from foliomill.domain import (
    ALL_USERS_LABEL,
    DEFAULT_FEE_CONFIG,
    PERIOD_END,
    UNLABELLED,
    FeeConfig,
)
from foliomill.functions.dates import calendar_months_between
from foliomill.functions.finance import discounted_fee


def with_archetype_rollup(df: DataFrame) -> DataFrame:
    """Emit each row twice: under its ``archetype`` (``unlabelled`` if null) and under ``all``."""
    rollup_labels = array(coalesce("archetype", lit(UNLABELLED)), lit(ALL_USERS_LABEL))
    return df.withColumn("archetype", explode(rollup_labels))


def book_by_archetype(
    labelled_assets_df: DataFrame, config: FeeConfig = DEFAULT_FEE_CONFIG
) -> DataFrame:
    """Aggregate users, AUM and fee revenue by month and archetype, with shares of monthly totals."""
    totals_df = (
        with_archetype_rollup(labelled_assets_df)
        .groupBy("month", "archetype")
        .agg(count("*").alias("users"), F.sum("avg_aum").alias("total_aum"))
    )

    def share_of_monthly_total(name: str) -> Column:
        monthly_total = F.max(when(col("archetype") == ALL_USERS_LABEL, col(name)))
        return try_divide(name, monthly_total.over(Window.partitionBy("month")))

    return totals_df.withColumns(
        {
            "fee_revenue": col("total_aum") * config.monthly_fee,
            "user_share": share_of_monthly_total("users"),
            "aum_share": share_of_monthly_total("total_aum"),
        }
    )


def realized_ltv(
    assets_df: DataFrame, config: FeeConfig = DEFAULT_FEE_CONFIG
) -> DataFrame:
    """Compute discounted revenue and observed months per horizon, from each user's first month.

    A month without snapshots earns no revenue but still counts towards the horizon.
    """
    month_number = calendar_months_between("month", "first_month") + 1
    discounted_revenue = discounted_fee(col("avg_aum"), month_number, config)
    aggregates = []
    for horizon in config.horizons:
        aggregates.append(count_if(month_number <= horizon).alias(f"months_{horizon}"))
        aggregates.append(
            F.sum(when(month_number <= horizon, discounted_revenue)).alias(
                f"ltv_{horizon}"
            )
        )
    return (
        assets_df.withColumn(
            "first_month", F.min("month").over(Window.partitionBy("user_id"))
        )
        .groupBy("user_id", "first_month")
        .agg(*aggregates)
    )


def with_future_revenue(
    assets_df: DataFrame,
    config: FeeConfig = DEFAULT_FEE_CONFIG,
    observed_until: date = PERIOD_END,
) -> DataFrame:
    """Add ``actual_<horizon>``: discounted revenue from each row's month onward.

    The value is null if the horizon does not end before ``observed_until``.
    """
    month_index = col("month_index")
    # Discount to a common base month so each horizon is a plain sum, then rebase to the row's month.
    base_month_value = discounted_fee(col("avg_aum"), month_index + 1, config)
    rebase_factor = F.pow(1 + config.monthly_discount_rate, month_index)
    user_window = Window.partitionBy("user_id").orderBy(month_index)
    actuals = {
        f"actual_{horizon}": when(
            month_index + horizon <= 0,
            F.sum(base_month_value).over(user_window.rangeBetween(0, horizon - 1))
            * rebase_factor,
        )
        for horizon in config.horizons
    }
    indexed_df = assets_df.withColumn(
        "month_index", calendar_months_between("month", lit(observed_until))
    )
    return indexed_df.withColumns(actuals).drop("month_index")
