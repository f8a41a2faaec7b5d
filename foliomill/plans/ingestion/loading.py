"""Load, validate and persist the three raw tables."""

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, lit

from foliomill.operators.gaps import date_gaps
from foliomill.operators.validation import (
    filter_invalid_rows,
    filter_valid_rows,
    validate,
)
from foliomill.operators.versions import get_current_rows
from foliomill.session import run_concurrently
from foliomill.sources.files import table_path
from foliomill.sources.parquet import read_export, read_table, write_table
from foliomill.sources.scratch import new_scratch_path
from foliomill.sources.tables import (
    MARKET,
    RAW_TABLES,
    SNAPSHOTS,
    STATES,
    PanelSpec,
    TableSpec,
)

logger = logging.getLogger(__name__)


def load_portfolio_snapshots(
    spark: SparkSession,
    data_dir: str,
    quarantine_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Validate raw snapshots, quarantine invalid rows and deduplicate by user and date."""
    return load_table(spark, data_dir, SNAPSHOTS, quarantine_dir, strict)


def load_user_states(
    spark: SparkSession,
    data_dir: str,
    quarantine_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Validate raw labels, quarantine invalid rows and deduplicate by user and calendar month."""
    return load_table(spark, data_dir, STATES, quarantine_dir, strict)


def load_market_data(
    spark: SparkSession,
    data_dir: str,
    quarantine_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Validate raw price bars, quarantine invalid rows and deduplicate by ticker and date."""
    return load_table(spark, data_dir, MARKET, quarantine_dir, strict)


def load_table(
    spark: SparkSession,
    data_dir: str,
    spec: PanelSpec,
    quarantine_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Read a raw table and return the most recently received valid row for each key.

    Invalid rows, with the rules they violate, and date gaps in the valid rows are written to
    ``quarantine_dir``. With ``strict``, any violation raises ``DataQualityError`` instead.
    Columns that are not in the schema pass through.
    """
    raw_df = read_table(spark, data_dir, spec)
    if strict:
        validate(raw_df, spec)
    else:
        output_dir = quarantine_dir or new_scratch_path(spark, "quarantine")
        tasks = [
            partial(step, raw_df, spec, output_dir)
            for step in (quarantine, report_gaps)
        ]
        run_concurrently(spark, tasks)
    return get_current_rows(raw_df, spec)


def quarantine(raw: DataFrame, spec: TableSpec, folder: str) -> DataFrame:
    """Write invalid rows, with a ``broken_rules`` column, to a table in ``folder``."""
    invalid_df = write_table(
        filter_invalid_rows(raw, spec).hint("rebalance"), folder, spec.name
    )
    if count := invalid_df.count():
        logger.warning(
            "Quarantined %d rows in %s", count, table_path(folder, spec.name)
        )
    return invalid_df


def report_gaps(
    raw: DataFrame, spec: PanelSpec, folder: str, valid_keys: DataFrame | None = None
) -> None:
    """Write date gaps between valid rows to ``<table>_gaps``, if ``spec.max_gap_days`` is set.

    Pass the precomputed ``valid_keys`` of ``raw`` to avoid an extra scan.
    """
    if spec.max_gap_days is None:
        return
    table_name = f"{spec.name}_gaps"
    valid_df = filter_valid_rows(raw, spec) if valid_keys is None else valid_keys
    gaps_df = date_gaps(valid_df, spec.entity, spec.max_gap_days)
    if (
        count := write_table(gaps_df, folder, table_name)
        .select(spec.entity)
        .distinct()
        .count()
    ):
        logger.warning(
            "%d histories have date gaps, listed in %s",
            count,
            table_path(folder, table_name),
        )


def copy_table(
    spark: SparkSession, source_dir: str, target_dir: str, name: str
) -> DataFrame:
    """Copy a table unchanged to ``target_dir`` and return the copy."""
    return write_table(
        spark.read.parquet(table_path(source_dir, name)), target_dir, name
    )


def import_raw_exports(spark: SparkSession, export_dir: str, raw_dir: str) -> None:
    """Populate ``raw_dir`` from exports of the three raw tables that lack ingestion timestamps."""
    for spec in RAW_TABLES:
        write_table(read_export(spark, export_dir, spec), raw_dir, spec.name)


def save_raw_tables(
    spark: SparkSession, data_dir: str, raw_dir: str | None = None
) -> DataFrame:
    """Copy snapshots, labels and price bars to ``raw_dir`` and return a summary row per table."""
    raw_dir = raw_dir or new_scratch_path(spark, "raw")
    copied_dfs = run_concurrently(
        spark,
        [
            partial(copy_table, spark, data_dir, raw_dir, spec.name)
            for spec in RAW_TABLES
        ],
    )
    summary_dfs = [
        df.agg(
            lit(spec.name).alias("table_name"),
            F.count("*").alias("n_rows"),
            count_distinct(spec.entity).alias("n_entities"),
            F.min(spec.period).alias("first_date"),
            F.max(spec.period).alias("last_date"),
        )
        for spec, df in zip(RAW_TABLES, copied_dfs)
    ]
    return reduce(DataFrame.unionByName, summary_dfs)
