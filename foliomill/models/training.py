"""Shared training utilities: holdout split, feature scaling and partitioning for iterative fits."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    expr,
    lit,
    log1p,
    stddev_pop,
    when,
)

from foliomill.functions.statistics import varies
from foliomill.sources.scratch import materialize

# Below the minimum, task startup overhead dominates. The maximum keeps a task's data in memory.
MIN_ROWS_PER_TASK = 10_000
MAX_ROWS_PER_TASK = 1_000_000


def is_holdout_user() -> Column:
    """Flag the roughly 20% of users who are excluded from training and used for evaluation."""
    return col("user_id").endswith("0") | col("user_id").endswith("5")


def with_log_aum(monthly_df: DataFrame) -> DataFrame:
    return monthly_df.withColumn("log_aum", log1p("avg_aum"))


def choose_task_count(
    spark: SparkSession, n_rows: int, min_rows: int = MIN_ROWS_PER_TASK
) -> int:
    """Return one task per core, adjusted to keep the rows per task within the size limits."""
    cores = spark.sparkContext.defaultParallelism
    return max(min(n_rows // min_rows, cores), math.ceil(n_rows / MAX_ROWS_PER_TASK), 1)


def training_rows(
    df: DataFrame, n_rows: int, key_cols: Sequence[str], *columns: Column | str
) -> DataFrame:
    """Checkpoint ``columns`` of ``df`` in balanced partitions, sized according to ``n_rows``.

    Rows are partitioned and sorted by ``key_cols``, which must form a unique key, so a seeded fit
    doesn't depend on the order of the input files.
    """
    n_partitions = choose_task_count(df.sparkSession, n_rows)
    return materialize(
        df.repartition(n_partitions, *key_cols)
        .sortWithinPartitions(*key_cols)
        .select(*columns)
    )


def weighted_sum(
    weights: Sequence[float], columns: Sequence[str], offset: float = 0.0
) -> Column:
    """Return the weighted sum of ``columns`` plus ``offset``."""
    terms = [
        f"{float(weight)!r}D * {name}"
        for weight, name in zip(weights, columns, strict=True)
    ]
    return expr(" + ".join([*terms, f"{float(offset)!r}D"]))


@dataclass(frozen=True)
class Scaler:
    """Standardises columns by mean and population standard deviation. Constant columns become 0."""

    columns: list[str]
    means: list[float]
    deviations: list[float]
    n_rows: int

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "Scaler":
        means = [coalesce(avg(name), lit(0.0)) for name in columns]
        stddevs = [when(varies(col(c)), stddev_pop(c)).otherwise(0.0) for c in columns]
        stats = df.agg(array(*means), array(*stddevs), count("*")).first()
        return cls(list(columns), *stats)

    @property
    def scaled(self) -> list[str]:
        """The names of the columns that ``transform`` adds."""
        return [f"z_{name}" for name in self.columns]

    def transform(self, df: DataFrame) -> DataFrame:
        z_scores = [
            (col(name) - mean) / stddev if stddev else lit(0.0)
            for name, mean, stddev in zip(self.columns, self.means, self.deviations)
        ]
        return df.withColumns(dict(zip(self.scaled, z_scores)))
