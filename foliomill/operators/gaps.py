"""Gap detection for daily time series."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    date_from_unix_date,
    datediff,
    explode,
    expr,
    greatest,
    lag,
    least,
    lit,
    pmod,
    sequence,
    unix_date,
    zeroifnull,
)

from foliomill.domain import PERIOD_END, PERIOD_START

DAYS_PER_BLOCK = 60


def days_present() -> Column:
    """Aggregate one month's rows into a bitmask with a bit set for each day that has a row."""
    return expr("bit_or(1L << (dayofmonth(date) - 1))")


def explode_present_dates(monthly_df: DataFrame, entity: str) -> DataFrame:
    """Explode each monthly ``days_present`` bitmask into ``entity, date`` rows."""
    offset = explode(sequence(lit(0), lit(30)))
    return (
        monthly_df.withColumn("offset", offset)
        .filter("bit_get(days_present, offset) = 1")
        .select(entity, date_add("month", col("offset")).alias("date"))
    )


def find_consecutive_day_runs(rows: DataFrame, entity: str) -> DataFrame:
    """Group each entity's dates into disjoint consecutive runs: ``entity, first_day, n_days``.

    Dates are packed into one bitmask per 60-day block before the shuffle. This deduplicates them
    and leaves later stages with 1/60 of the rows. Runs are split at block boundaries, so two runs
    may be adjacent.
    """
    epoch_day = unix_date("date")
    offset = pmod(epoch_day, lit(DAYS_PER_BLOCK))
    block_masks = (
        rows.dropna(subset=[entity, "date"])
        .select(
            entity, (epoch_day - offset).alias("block_start"), offset.alias("offset")
        )
        .groupBy(entity, "block_start")
        .agg(expr("bit_or(1L << offset)").alias("days"))
    )
    run_starts = (
        block_masks.withColumn(
            "offset", explode(sequence(lit(0), lit(DAYS_PER_BLOCK - 1)))
        )
        .filter("bit_get(days & ~(days << 1), offset) = 1")
        .withColumn("onward", expr("days >> offset"))
    )
    # Adding 1 clears the trailing set bits, which are the days of the run.
    return run_starts.select(
        entity,
        date_from_unix_date(col("block_start") + col("offset")).alias("first_day"),
        expr("bit_count(onward & ~(onward + 1))").alias("n_days"),
    )


def date_gaps(rows: DataFrame, entity: str, max_gap_days: int) -> DataFrame:
    """Return ``entity, date_before, date_after, gap_days`` for each gap over ``max_gap_days``."""
    if max_gap_days < 1:
        raise ValueError(
            "max_gap_days must be at least 1, the distance of neighbouring days"
        )
    last_day = date_add("first_day", col("n_days") - 1)
    entity_window = Window.partitionBy(entity).orderBy("first_day")
    return (
        find_consecutive_day_runs(rows, entity)
        .select(
            entity,
            lag(last_day).over(entity_window).alias("date_before"),
            col("first_day").alias("date_after"),
        )
        .withColumn("gap_days", datediff("date_after", "date_before"))
        .filter(col("gap_days") > max_gap_days)
    )


def compute_panel_completeness(
    rows: DataFrame, start: date = PERIOD_START, end: date = PERIOD_END
) -> DataFrame:
    """Summarize in one row how completely snapshots cover every user and day in ``[start, end)``.

    Each user and date counts once. Holes are missing days between a user's first and last dates.
    """
    run_end = date_add("first_day", col("n_days"))
    overlap_days = datediff(least(run_end, lit(end)), greatest("first_day", lit(start)))
    user_coverage = (
        find_consecutive_day_runs(rows, "user_id")
        .groupBy("user_id")
        .agg(
            F.sum("n_days").alias("days"),
            F.sum(greatest(overlap_days, lit(0))).alias("days_in_period"),
            (datediff(F.max(run_end), F.min("first_day")) - F.sum("n_days")).alias(
                "holes"
            ),
        )
    )
    return user_coverage.agg(
        zeroifnull(F.sum("days")).alias("n_rows"),
        count("*").alias("n_users"),
        count_if(col("days_in_period") < (end - start).days).alias("incomplete_users"),
        count_if(col("holes") > 0).alias("users_with_holes"),
        zeroifnull(F.sum("holes")).alias("missing_days"),
    )
