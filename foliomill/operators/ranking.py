"""Exact ranks and quantiles for groups that are too large for one task."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    expr,
    floor,
    lit,
    spark_partition_id,
    struct,
    when,
)

from foliomill.operators.signals import preceding_rows_frame
from foliomill.sources.scratch import lookup_table, materialize


def with_running_total(
    df: DataFrame, group_cols: Sequence[str], order_col: str, weight_col: str
) -> DataFrame:
    """Add ``below``, the summed weight of a group's preceding rows, and ``total``, the group sum.

    ``df`` must have one row per group and ``order_col`` value. A plain window would send each group
    to a single task. Instead, rows are range-partitioned into buckets that are summed in parallel,
    and only one subtotal per group and bucket is accumulated across tasks.
    """
    return _running_total_within_buckets(
        *_split_into_range_buckets(df, group_cols, order_col, weight_col),
        group_cols,
        order_col,
        weight_col,
    )


def with_ntile(
    df: DataFrame,
    group_cols: Sequence[str],
    score_col: str,
    key_cols: Sequence[str],
    n_tiles: int,
    output_col: str,
) -> DataFrame:
    """Split each group into ``n_tiles`` equal-sized tiles, numbered from 1 for the highest score.

    Ties are broken by ascending ``key_cols``. ``df`` is read twice, so checkpoint it if it is
    expensive to compute.
    """
    sort_key = struct((-col(score_col)).alias("score"), *key_cols)
    keyed_df = df.withColumns({"_place": sort_key, "_one": lit(1)})
    ranked_df = with_running_total(keyed_df, group_cols, "_place", "_one")
    return ranked_df.select(
        *df.columns, expr(f"int({n_tiles} * below DIV total) + 1").alias(output_col)
    )


def exact_quantiles(
    df: DataFrame, group_col: str, probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute linearly interpolated quantiles of non-null ``value`` per group, one column each."""
    value_counts_df = df.dropna(subset="value").groupBy(group_col, "value").count()
    bucketed_df, bucket_totals_df = _split_into_range_buckets(
        value_counts_df, [group_col], "value", "count"
    )
    positions = {
        name: probability * (col("total") - 1)
        for name, probability in probabilities.items()
    }
    ranks = [
        round_fn(position)
        for position in positions.values()
        for round_fn in (floor, ceil)
    ]

    def contains_rank(rank: Column, start_col: str, size_col: str) -> Column:
        return (rank >= col(start_col)) & (rank < col(start_col) + col(size_col))

    def value_at_rank(rank: Column) -> Column:
        return F.max(when(contains_rank(rank, "below", "count"), col("value")))

    # Use the subtotals to prune buckets, so only the few containing a target rank are sorted.
    target_buckets_df = bucket_totals_df.filter(
        reduce(or_, [contains_rank(rank, "offset", "subtotal") for rank in ranks])
    )
    ranked_df = _running_total_within_buckets(
        bucketed_df, target_buckets_df, [group_col], "value", "count"
    )
    quantiles = []
    for name, position in positions.items():
        lower = value_at_rank(floor(position))
        upper = value_at_rank(ceil(position))
        quantiles.append(
            (lower + (upper - lower) * (position - floor(position))).alias(name)
        )
    return ranked_df.groupBy(group_col, "total").agg(*quantiles).drop("total")


def _split_into_range_buckets(
    df: DataFrame, group_cols: Sequence[str], order_col: str, weight_col: str
) -> tuple[DataFrame, DataFrame]:
    """Return rows with a bucket ID (``slice``), and per-bucket ``subtotal``, ``offset``, ``total``."""
    # Checkpoint so that the subtotals and any retried tasks see the same bucket assignments.
    bucketed_df = materialize(
        df.repartitionByRange(*group_cols, order_col).withColumn(
            "slice", spark_partition_id()
        )
    )
    group_window = Window.partitionBy(*group_cols)
    preceding_total = F.sum("subtotal").over(
        preceding_rows_frame(group_window.orderBy("slice"))
    )
    subtotals_df = bucketed_df.groupBy(*group_cols, "slice").agg(
        F.sum(weight_col).alias("subtotal")
    )
    return bucketed_df, subtotals_df.withColumns(
        {
            "offset": coalesce(preceding_total, lit(0)),
            "total": F.sum("subtotal").over(group_window),
        }
    )


def _running_total_within_buckets(
    bucketed_df: DataFrame,
    bucket_totals_df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    weight_col: str,
) -> DataFrame:
    preceding_weight = F.sum(weight_col).over(
        preceding_rows_frame(
            Window.partitionBy(*group_cols, "slice").orderBy(order_col)
        )
    )
    return (
        bucketed_df.join(lookup_table(bucket_totals_df), [*group_cols, "slice"])
        .withColumn("below", col("offset") + coalesce(preceding_weight, lit(0)))
        .drop("slice", "subtotal", "offset")
    )
