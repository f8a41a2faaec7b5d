"""Row-based rolling statistics. Nulls count towards the window size but are not observations."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    floor,
    lag,
    lit,
    max_by,
    row_number,
    sqrt,
    var_pop,
    when,
)

MOMENT_AGGREGATES = {"n": count, "mean": avg, "var": var_pop}


def rolling_stat(
    agg_fn: Callable[[Column], Column],
    value: Column,
    window_spec: WindowSpec,
    window_size: int,
    min_periods: int,
) -> Column:
    """Aggregate the last ``window_size`` rows; null if fewer than ``min_periods`` are non-null.

    Spark recomputes a sliding frame for every row. That is fine for a single series; for a whole
    panel use ``with_rolling_moments``.
    """
    frame = window_spec.rowsBetween(1 - window_size, Window.currentRow)
    return when(count(value).over(frame) >= min_periods, agg_fn(value).over(frame))


def with_rolling_moments(
    df: DataFrame, entity_col: str, window_size: int, columns: Sequence[str]
) -> DataFrame:
    """Add ``<column>_n``, ``_mean`` and ``_sd`` over each entity's last ``window_size`` rows by date.

    Each series is split into blocks of ``window_size`` rows. Any window is then the tail of one
    block plus the head of the next. Both are running aggregates, so the cost per row is independent
    of ``window_size``. Unlike differencing cumulative sums, this never subtracts expired values, so
    an outlier causes no rounding error once it leaves the window.
    """
    row_index = row_number().over(Window.partitionBy(entity_col).orderBy("date")) - 1
    block_window = Window.partitionBy(entity_col, "_block")
    tail_frame = block_window.orderBy(desc("date")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    head_frame = block_window.orderBy("date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    entity_window = Window.partitionBy(entity_col).orderBy("_block", "date")

    moment_aggs = {
        f"{name}_{moment}": agg_fn(name)
        for name in columns
        for moment, agg_fn in MOMENT_AGGREGATES.items()
    }
    tail_cols = {
        f"_tail_{alias}": expr.over(tail_frame) for alias, expr in moment_aggs.items()
    }
    head_cols = {
        f"_head_{alias}": expr.over(head_frame) for alias, expr in moment_aggs.items()
    }
    merged_cols = {
        alias: expr for name in columns for alias, expr in _merge_moments(name).items()
    }
    return (
        df.withColumn("_block", floor(row_index / window_size))
        .withColumns(tail_cols)
        .withColumns(head_cols)
        .withColumns(
            {
                tail_col: lag(tail_col, window_size).over(entity_window)
                for tail_col in tail_cols
            }
        )
        .withColumns(merged_cols)
        .drop("_block", *tail_cols, *head_cols)
    )


def last_non_null_value(value: Column) -> Column:
    """Return an aggregate expression for the latest non-null value by date."""
    return max_by(value, when(value.isNotNull(), col("date")))


def _merge_moments(name: str) -> dict[str, Column]:
    """Merge a window's tail and head moments into a count, mean and sample standard deviation."""
    n1, mean1, var1 = (
        coalesce(f"_tail_{name}_{moment}", lit(0)) for moment in MOMENT_AGGREGATES
    )
    n2, mean2, var2 = (
        coalesce(f"_head_{name}_{moment}", lit(0)) for moment in MOMENT_AGGREGATES
    )
    n = n1 + n2
    sum_squares = (
        n1 * var1 + n2 * var2 + (mean1 - mean2) * (mean1 - mean2) * n1 * n2 / n
    )
    return {
        f"{name}_n": n,
        f"{name}_mean": when(n > 0, (n1 * mean1 + n2 * mean2) / n),
        f"{name}_sd": when(n > 1, sqrt(sum_squares / (n - 1))),
    }
