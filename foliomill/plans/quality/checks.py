"""Data quality checks for the raw tables and the feature table."""

from collections.abc import Iterable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit

from foliomill.operators import gaps, lifecycle, validation, versions
from foliomill.plans.ingestion.loading import quarantine
from foliomill.plans.inputs import InputTables
from foliomill.session import run_concurrently
from foliomill.sources.files import join
from foliomill.sources.parquet import read_table, write_table
from foliomill.sources.scratch import materialize, new_scratch_path
from foliomill.sources.tables import (
    FEATURE_MATRIX,
    MARKET,
    RAW_TABLES,
    SNAPSHOTS,
    STATES,
    PanelSpec,
)


def validate_raw_tables(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Count the violations of each validation rule in the three raw tables.

    With ``strict``, any violation raises a ``DataQualityError`` listing all failed rules.
    """
    report_df = _union_reports(
        validation.build_validation_report(read_table(spark, data_dir, spec), spec)
        for spec in RAW_TABLES
    )
    if strict:
        report_df = materialize(report_df)
        rule_label = concat_ws(" ", "table_name", "rule")
        validation.raise_on_failure(report_df, "the raw tables", rule_label)
    return report_df


def quarantine_invalid_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split each raw table into ``valid`` and ``quarantine`` directories; return the rejected rows."""
    output_dir = output_dir or new_scratch_path(spark, "screened")

    def split_table(spec: PanelSpec) -> DataFrame:
        raw_df = read_table(spark, data_dir, spec)
        write_table(
            raw_df.filter(validation.is_valid(spec)),
            join(output_dir, "valid"),
            spec.name,
        )
        rejected_df = quarantine(raw_df, spec, join(output_dir, "quarantine"))
        date_col = col(spec.period).alias("date")
        return rejected_df.select(
            *_table_and_entity_columns(spec), date_col, "received_at", "broken_rules"
        )

    return _union_reports(
        run_concurrently(spark, [partial(split_table, spec) for spec in RAW_TABLES])
    )


def repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the raw tables, whether their values are identical or conflicting."""
    return _union_reports(
        versions.find_duplicate_keys(read_table(spark, data_dir, spec), spec).select(
            *_table_and_entity_columns(spec),
            col(spec.period).alias("date"),
            "n_rows",
            "n_versions",
            "first_received",
            "last_received",
        )
        for spec in RAW_TABLES
    )


def date_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date gaps longer than ``max_gap_days`` in the valid account and price histories."""
    inputs = InputTables(spark, data_dir)
    return _union_reports(
        gaps.date_gaps(inputs.valid(spec), spec.entity, spec.max_gap_days).select(
            *_table_and_entity_columns(spec), "date_before", "date_after", "gap_days"
        )
        for spec in (SNAPSHOTS, MARKET)
    )


def panel_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the completeness of the valid snapshots against one expected row per user and day."""
    return gaps.compute_panel_completeness(
        InputTables(spark, data_dir).valid(SNAPSHOTS)
    )


def label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count labelled users, unlabelled users and unmatched labels per month."""
    inputs = InputTables(spark, data_dir)
    return lifecycle.label_coverage(inputs.valid(SNAPSHOTS), inputs.valid(STATES))


def feature_matrix_checks(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Count violations per checked feature table column. With ``strict``, raise if there are any."""
    report_df = validation.check_feature_matrix(InputTables(spark, data_dir).matrix())
    if strict:
        report_df = materialize(report_df)
        validation.raise_on_failure(report_df, FEATURE_MATRIX.name, "column_name")
    return report_df


def _table_and_entity_columns(spec: PanelSpec) -> tuple[Column, Column]:
    return lit(spec.name).alias("table_name"), col(spec.entity).alias("entity")


def _union_reports(reports: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, reports)
