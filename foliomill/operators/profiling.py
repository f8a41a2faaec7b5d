"""Data profiling for the feature table and the daily snapshots."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    stddev_samp,
    struct,
    try_divide,
    when,
    xxhash64,
)

from foliomill.domain import FEATURES, ROLLING_FEATURES
from foliomill.functions.dates import truncate_to_month
from foliomill.functions.reshape import explode_mappings, named
from foliomill.functions.statistics import pearson_correlation, varies
from foliomill.operators.ranking import exact_quantiles
from foliomill.sources.scratch import materialize, create_small_df

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# The relative rank error of an approximate quartile is at most 1 / accuracy.
QUARTILE_ACCURACY = 1_000
# A HyperLogLog sketch has 2 ** lg_config_k registers. At 14 its standard error is 0.8%.
HLL_LG_CONFIG_K = 14


def summarize_feature_matrix(matrix_df: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Return one row with the table's size and null percentage, excluding rolling metrics.

    Additional aggregates can be passed as keyword arguments.
    """
    non_rolling_cols = [
        name for name in matrix_df.columns if name not in ROLLING_FEATURES
    ]
    nulls_per_row = expr(
        " + ".join(f"int({name} IS NULL)" for name in non_rolling_cols)
    )
    null_pct = try_divide(
        100.0 * F.sum(nulls_per_row), count("*") * len(non_rolling_cols)
    )
    return matrix_df.agg(
        count("*").alias("n_rows"),
        count_distinct("user_id").alias("n_users"),
        count_distinct("month").alias("n_months"),
        null_pct.alias("non_rolling_null_pct"),
        *named(extra_aggs),
    )


def null_profile(matrix_df: DataFrame) -> DataFrame:
    """Compute the null count and percentage of each column in a single pass."""
    non_null_counts = [count(name).alias(name) for name in matrix_df.columns]
    counts_df = matrix_df.agg(count("*").alias("n_rows"), *non_null_counts)
    null_counts = explode_mappings(
        {"column_name": name, "n_nulls": col("n_rows") - col(name)}
        for name in matrix_df.columns
    )
    return counts_df.select("n_rows", null_counts).select(
        "column_name",
        "n_nulls",
        try_divide(100.0 * col("n_nulls"), "n_rows").alias("null_pct"),
        col("column_name").isin(*ROLLING_FEATURES).alias("is_rolling"),
    )


def describe_features(
    matrix_df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return each feature's count, mean, sample standard deviation, min, max and exact quartiles."""
    features_df = materialize(matrix_df.select(*features))
    agg_fns = {"n": count, "mean": avg, "std": stddev_samp, "min": F.min, "max": F.max}
    summaries = [
        struct(
            lit(name).alias("feature"),
            *[agg_fn(name).alias(stat) for stat, agg_fn in agg_fns.items()],
        )
        for name in features
    ]
    stats_df = features_df.agg(array(*summaries).alias("summaries")).select(
        inline("summaries")
    )
    long_df = features_df.unpivot([], list(features), "feature", "value")
    return stats_df.join(
        exact_quantiles(long_df, "feature", QUARTILES), "feature", "left"
    ).select("feature", "n", "mean", "std", "min", *QUARTILES, "max")


def feature_correlations(
    matrix_df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute the Pearson correlation of each feature pair over rows where both are non-null.

    Map-side partial aggregation reduces each task's rows to one set of moments per column pair
    before the shuffle.
    """
    names = sorted(features)
    index_pairs = list(combinations(range(len(names)), 2))
    index_pairs_sql = ", ".join(f"({a} AS a, {b} AS b)" for a, b in index_pairs)
    x, y = col("x"), col("y")
    correlations_df = (
        matrix_df.select(array(*names).alias("row"))
        .selectExpr("row", f"inline(array({index_pairs_sql}))")
        .selectExpr("a", "b", "row[a] AS x", "row[b] AS y")
        .filter(x.isNotNull() & y.isNotNull())
        .groupBy("a", "b")
        .agg(count("*").alias("n"), pearson_correlation(x, y).alias("correlation"))
    )
    feature_pairs_df = create_small_df(
        matrix_df.sparkSession,
        [(a, b, names[a], names[b]) for a, b in index_pairs],
        "a int, b int, feature_a string, feature_b string",
    )
    return (
        feature_pairs_df.join(correlations_df, ["a", "b"], "left")
        .drop("a", "b")
        .fillna({"n": 0})
    )


def features_by_archetype(
    matrix_df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return each feature's mean per archetype and its z-score against all labelled rows."""
    value = col("value")
    stats_df = (
        matrix_df.unpivot("archetype", list(features), "feature", "value")
        .dropna(subset=["archetype", "value"])
        .groupingSets([["feature", "archetype"], ["feature"]], "feature", "archetype")
        .agg(
            count(value).alias("n"),
            avg(value).alias("mean"),
            stddev_samp(value).alias("std"),
            varies(value).alias("varies"),
        )
    )
    is_non_constant_total = col("archetype").isNull() & col("varies")
    overall_mean, overall_std = (
        F.max(when(is_non_constant_total, col(name))).over(
            Window.partitionBy("feature")
        )
        for name in ("mean", "std")
    )
    return (
        stats_df.withColumn(
            "separation", try_divide(col("mean") - overall_mean, overall_std)
        )
        .dropna(subset="archetype")
        .drop("varies")
    )


def approx_monthly_quartiles(
    daily_df: DataFrame, measures: Sequence[str], accuracy: int = QUARTILE_ACCURACY
) -> DataFrame:
    """Return the exact count, min and max and the approximate quartiles per measure and month."""
    summaries = []
    for name in measures:
        value = col(name).cast("double")
        quartiles = percentile_approx(value, list(QUARTILES.values()), accuracy)
        summaries.append(
            struct(
                lit(name).alias("measure"),
                count(value).alias("n"),
                F.min(value).alias("min"),
                *[
                    quartiles[index].alias(label)
                    for index, label in enumerate(QUARTILES)
                ],
                F.max(value).alias("max"),
            )
        )
    grouped_by_month = daily_df.groupBy(truncate_to_month("date").alias("month"))
    return grouped_by_month.agg(array(*summaries).alias("measures")).select(
        "month", inline("measures")
    )


def approx_trading_users(
    daily_df: DataFrame, lg_config_k: int = HLL_LG_CONFIG_K
) -> DataFrame:
    """Count users who traded on each date and estimate distinct traders over 30 and 90 days.

    Snapshots are aggregated into one HyperLogLog sketch per date. Thirty daily sketches are merged
    into each trailing 30-day window, and three of those into each trailing 90-day window.
    """
    trader_hash = when(col("num_trades_today") > 0, xxhash64("user_id"))
    daily_sketches_df = daily_df.groupBy("date").agg(
        count(trader_hash).alias("users_today"),
        hll_sketch_agg(trader_hash, lg_config_k).alias("sketch"),
    )
    sketches_30d_df = _merge_sketches(daily_sketches_df, range(30), "users_30d")
    sketches_90d_df = _merge_sketches(sketches_30d_df, (0, 30, 60), "users_90d")
    return sketches_90d_df.dropna(subset="users_today").drop("sketch")


def _merge_sketches(
    sketches_df: DataFrame, lags: Sequence[int], estimate_col: str
) -> DataFrame:
    """For each date, union the sketches from ``lags`` days earlier and keep its other columns."""
    passthrough_cols = [
        name for name in sketches_df.columns if name not in ("date", "sketch")
    ]
    return (
        sketches_df.withColumn("lag", explode(lit(list(lags))))
        .groupBy(date_add("date", col("lag")).alias("date"))
        .agg(
            *[
                F.max(when(col("lag") == 0, col(name))).alias(name)
                for name in passthrough_cols
            ],
            hll_union_agg("sketch").alias("sketch"),
        )
        .withColumn(estimate_col, hll_sketch_estimate("sketch"))
    )
