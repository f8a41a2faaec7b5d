"""Monitor the feature table for monthly drift and revisions caused by late-arriving data."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    lit,
    log,
    struct,
    when,
    zip_with,
)

from foliomill.domain import FEATURES, HOLDOUT_START, PREDICTORS, USER_MONTH_KEY
from foliomill.functions.reshape import explode_mappings
from foliomill.operators.ranking import exact_quantiles
from foliomill.sources.scratch import lookup_table, materialize

DRIFT_BINS = 10
# Lower bound on a bin's share, which keeps the logarithm finite for empty bins.
MIN_BIN_SHARE = 1e-4
# Comparison precision. Smaller differences are floating-point noise from summation order.
ROUNDING_DECIMALS = 9


def feature_drift(
    matrix_df: DataFrame,
    since: date = HOLDOUT_START,
    features: Sequence[str] = PREDICTORS,
) -> DataFrame:
    """Compute the population stability index (PSI) per feature and month from ``since`` onward.

    The baseline is all months before ``since``. Bins are its exact deciles, plus one for nulls. By
    convention, under 0.1 is stable and over 0.25 means models trained on it need retraining.
    """
    rounded_df = materialize(
        matrix_df.select(
            "month", *[F.round(c, ROUNDING_DECIMALS).alias(c) for c in features]
        )
    )
    long_df = rounded_df.unpivot("month", list(features), "feature", "value")
    deciles = {f"edge_{n}": n / DRIFT_BINS for n in range(1, DRIFT_BINS)}
    bin_edges_df = exact_quantiles(
        long_df.filter(col("month") < since), "feature", deciles
    )

    bin_index = sum((col("value") > col(edge)).cast("int") for edge in deciles)
    histogram = array(*[count_if(col("bin") == n) for n in range(-1, DRIFT_BINS)])
    histograms_df = (
        long_df.join(lookup_table(bin_edges_df), "feature")
        .withColumn("bin", coalesce(bin_index, lit(-1)))
        .groupBy("feature", when(col("month") >= since, col("month")).alias("month"))
        .agg(count("*").alias("n"), histogram.alias("counts"))
        .withColumn(
            "shares", expr(f"transform(counts, c -> greatest(c / n, {MIN_BIN_SHARE}D))")
        )
    )
    baseline = F.max(when(col("month").isNull(), col("shares")))
    psi_terms = zip_with(
        "shares",
        "baseline",
        lambda actual, expected: (actual - expected) * log(actual / expected),
    )
    return (
        histograms_df.withColumn(
            "baseline", baseline.over(Window.partitionBy("feature"))
        )
        .dropna(subset="month")
        .withColumn("psi", aggregate(psi_terms, lit(0.0), lambda acc, x: acc + x))
        .select("feature", "month", "n", "psi")
    )


def feature_revisions(
    previous_df: DataFrame, current_df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return the revised row count and largest change since ``previous_df``, per month and feature.

    A change to or from null counts as a revision but does not contribute to ``max_change``.
    """

    def pack_features(matrix_df: DataFrame, name: str) -> DataFrame:
        return matrix_df.select(*USER_MONTH_KEY, struct(*features).alias(name))

    value_pairs = explode_mappings(
        {"feature": name, "old": col("earlier")[name], "new": col("current")[name]}
        for name in features
    )
    old, new = col("old"), col("new")
    abs_change = F.abs(new - old)
    exceeds_tolerance = abs_change > 10.0**-ROUNDING_DECIMALS * greatest(
        F.abs(old), lit(1.0)
    )
    return (
        pack_features(previous_df, "earlier")
        .join(pack_features(current_df, "current"), list(USER_MONTH_KEY))
        .select("month", value_pairs)
        .groupBy("month", "feature")
        .agg(
            count("*").alias("n_rows"),
            count_if(exceeds_tolerance | (old.isNull() != new.isNull())).alias(
                "n_revised"
            ),
            F.max(when(exceeds_tolerance, abs_change)).alias("max_change"),
        )
    )
