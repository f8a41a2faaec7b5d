"""Deduplication of feeds that deliver multiple versions of the same key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc_nulls_last,
    row_number,
    xxhash64,
)

from foliomill.operators.validation import filter_valid_rows
from foliomill.sources.scratch import is_small, materialize
from foliomill.sources.tables import PanelSpec


def deduplicate_by_key(
    rows: DataFrame, key: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Keep the first row per key, ordered by the ``precedence`` columns descending with nulls last.

    Spark applies this top-1 filter both before and after the shuffle, which limits skew: a
    frequently resent account shuffles only one row per date and input split, and its dates are
    spread across tasks.
    """
    window = Window.partitionBy(*key).orderBy(*map(desc_nulls_last, precedence))
    ranked = rows.withColumn("_version", row_number().over(window))
    return ranked.filter(col("_version") == 1).drop("_version")


def get_precedence_columns(spec: PanelSpec, columns: Sequence[str]) -> Sequence[str]:
    """Return the shortest prefix of ``spec.precedence`` that determines the values of ``columns``."""
    return spec.precedence[: max(map(spec.precedence.index, columns)) + 1]


def get_current_rows(
    raw: DataFrame, spec: PanelSpec, columns: Sequence[str] = ()
) -> DataFrame:
    """Return the most recently received valid row per key. Invalid rows never replace valid ones.

    Passing the required non-key ``columns`` reduces the shuffle size, because unused columns are
    no longer needed as tie-breakers. By default all columns are kept, including those not declared
    in ``spec``.
    """
    valid_rows = filter_valid_rows(raw, spec)
    if not columns:
        return deduplicate_by_key(valid_rows, spec.key, spec.precedence)
    latest = deduplicate_by_key(
        valid_rows, spec.key, get_precedence_columns(spec, columns)
    )
    return latest.select(*spec.key, *columns)


def get_current_rows_for_entities(
    entities: DataFrame, raw: DataFrame, spec: PanelSpec, columns: Sequence[str] = ()
) -> DataFrame:
    """Return the current rows for ``entities``, which must be distinct.

    A small set filters the scan with a broadcast semi join. A large set is joined only after
    deduplication to avoid skew: shuffling raw rows by entity would send every version of a hot
    key to a single task.
    """
    entities = materialize(entities.select(spec.entity))
    if is_small(entities):
        filtered = raw.join(broadcast(entities), spec.entity, "left_semi")
        return get_current_rows(filtered, spec, columns)
    return get_current_rows(raw, spec, columns).join(
        entities.hint("merge"), spec.entity
    )


def find_duplicate_keys(raw: DataFrame, spec: PanelSpec) -> DataFrame:
    """Return the keys with multiple valid rows. ``n_versions > 1`` means their values conflict."""
    versions = (
        filter_valid_rows(raw, spec)
        .groupBy(*spec.content)
        .agg(
            count("*").alias("copies"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
    )
    key_stats = versions.groupBy(*spec.key).agg(
        F.sum("copies").alias("n_rows"),
        count("*").alias("n_versions"),
        F.min("first_received").alias("first_received"),
        F.max("last_received").alias("last_received"),
    )
    return key_stats.filter(col("n_rows") > 1)


def get_latest_month_per_user(monthly: DataFrame) -> DataFrame:
    """Return each user's latest row from a table with one row per user and month."""
    return deduplicate_by_key(monthly, ["user_id"], ["month"])


def compute_fingerprint(table: DataFrame) -> str:
    """Compute an order-independent checksum of a table's rows."""
    row_hash = xxhash64(*table.columns).cast("decimal(20, 0)")
    row_count, hash_sum = table.agg(count("*"), F.sum(row_hash)).first()
    return f"{row_count}:{hash_sum}"
