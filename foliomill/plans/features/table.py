"""Full build, incremental refresh and single-month backfill of the feature table."""

import logging
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, last_day, lit

from foliomill.domain import (
    LAST_DELIVERY,
    DEFAULT_RISK_CONFIG,
    USER_MONTH_KEY,
    RiskConfig,
)
from foliomill.operators.gaps import explode_present_dates, days_present
from foliomill.operators.matrix import attach_labels
from foliomill.operators.profiling import summarize_feature_matrix
from foliomill.plans.features.state import RefreshState
from foliomill.plans.ingestion.loading import quarantine, report_gaps
from foliomill.plans.inputs import InputTables
from foliomill.plans.quality.checks import validate_raw_tables
from foliomill.session import run_concurrently
from foliomill.sources import files
from foliomill.sources.parquet import require_columns
from foliomill.sources.rules import DataQualityError
from foliomill.sources.scratch import materialize, new_scratch_path
from foliomill.sources.stored import MONTH_PARTITIONING, StoredTable
from foliomill.sources.tables import FEATURE_MATRIX, RAW_TABLES, SNAPSHOTS

logger = logging.getLogger(__name__)

DEFAULT_BACKFILL_MONTH = date(2023, 6, 1)


def get_feature_table(
    spark: SparkSession, features_dir: str, by_month: bool | None = None
) -> StoredTable:
    """Return the feature table in ``features_dir``.

    The table is sorted by user and month, or partitioned by month if ``by_month`` is true. By
    default, the layout is detected from the existing files.
    """
    path = files.table_path(features_dir, FEATURE_MATRIX.name)
    make_table = partial(
        StoredTable, spark, path, FEATURE_MATRIX.schema(), USER_MONTH_KEY
    )
    if by_month is None:
        by_month = make_table(MONTH_PARTITIONING).has_partitions()
    return make_table(MONTH_PARTITIONING if by_month else None)


def read_features(spark: SparkSession, features_dir: str) -> DataFrame:
    """Read the stored feature table."""
    return get_feature_table(spark, features_dir).read()


def feature_matrix(
    spark: SparkSession,
    raw_dir: str,
    features_dir: str | None = None,
    risk_free_rate: float = DEFAULT_RISK_CONFIG.risk_free_rate,
    *,
    quarantine_dir: str | None = None,
    strict: bool = False,
    by_month: bool = False,
) -> DataFrame:
    """Run the main job: validate the raw tables, then build, check and overwrite the feature table.

    Invalid raw rows and date gap reports are written to the quarantine directory, and failed output
    checks are logged. With ``strict``, any of these raises ``DataQualityError`` and leaves the
    stored table unchanged. The table is sorted by user and month; ``by_month`` partitions it by
    month instead, so a backfill can overwrite a single partition. Its counts, null rate and check
    results are saved alongside it in ``feature_matrix.json``. Returns the written rows.
    """
    features_dir = features_dir or new_scratch_path(spark, "features")
    inputs = InputTables(spark, raw_dir, RiskConfig(risk_free_rate))
    if strict:
        validate_raw_tables(spark, raw_dir, strict=True)
        matrix_df = materialize(inputs.matrix())
    else:
        matrix_df = _build_matrix_with_quarantine(
            inputs, quarantine_dir or files.join(features_dir, "quarantine")
        )

    report = _validate_matrix(matrix_df, strict)
    RefreshState(spark, features_dir).withdraw()
    get_feature_table(spark, features_dir).finish_update()
    table = get_feature_table(spark, features_dir, by_month)
    table.overwrite_in_order(matrix_df)
    files.write_json(
        spark, files.join(features_dir, f"{FEATURE_MATRIX.name}.json"), report
    )
    return table.read()


def incremental_feature_refresh(
    spark: SparkSession,
    raw_dir: str,
    features_dir: str | None = None,
    since: datetime = LAST_DELIVERY,
    risk_config: RiskConfig = DEFAULT_RISK_CONFIG,
    *,
    quarantine_dir: str | None = None,
) -> DataFrame:
    """Apply the rows received at or after ``since`` and return the full feature table.

    If the table does not exist, it is bootstrapped from the rows received before ``since``. Invalid
    rows in the increment are quarantined, and ``is_new`` flags the rows the increment inserted. The
    refresh is idempotent, and also picks up rows received between the last watermark and ``since``.

    Only the increment is read from the raw snapshots. Affected months are recomputed from the
    refresh state stored alongside the table and upserted into that state. A single new deposit
    changes all of a user's months, so the table is then rewritten from those monthly rows. The
    first refresh after a full build or backfill has to rebuild the state from all rows.
    """
    features_dir, since = features_dir or new_scratch_path(
        spark, "features"
    ), since.astimezone(UTC)
    table = get_feature_table(spark, features_dir)
    state = RefreshState(spark, features_dir)
    inputs = InputTables(spark, raw_dir, risk_config)

    def write_features(source_tables: InputTables) -> None:
        table.overwrite_in_order(
            attach_labels(state.features(), source_tables.states())
        )

    if state.cutoffs(risk_config) is None and not table.is_built():
        bootstrap_inputs = InputTables(
            spark, raw_dir, risk_config, received_before=since
        )
        state.rebuild(bootstrap_inputs, since, None)
        write_features(bootstrap_inputs)

    watermarks = state.cutoffs(risk_config) or {}
    increments = {
        spec.name: inputs.raw(spec).filter(
            col("received_at") >= min(since, watermarks.get(spec.name, since))
        )
        for spec in RAW_TABLES
    }
    if watermarks:
        update_state = partial(state.apply, inputs, increments, since)
    else:
        update_state = partial(state.rebuild, inputs, since, table.read_for_update())
    quarantine_dir = quarantine_dir or files.join(features_dir, "quarantine")
    batch_quarantine_dir = files.join(quarantine_dir, f"since-{since:%Y%m%dT%H%M%S}")
    quarantine_tasks = [
        partial(quarantine, increments[spec.name], spec, batch_quarantine_dir)
        for spec in RAW_TABLES
    ]
    run_concurrently(spark, [update_state, *quarantine_tasks])
    write_features(inputs)
    new_keys_df = state.added(since).withColumn("is_new", lit(True))
    return (
        table.read()
        .join(new_keys_df, list(USER_MONTH_KEY), "left")
        .fillna({"is_new": False})
    )


def backfill_feature_month(
    spark: SparkSession,
    raw_dir: str,
    features_dir: str | None = None,
    month: date = DEFAULT_BACKFILL_MONTH,
    risk_config: RiskConfig = DEFAULT_RISK_CONFIG,
) -> DataFrame:
    """Rebuild and return one month of the feature table, leaving other months' rows unchanged.

    If the table is partitioned by month, only that partition is overwritten. A table created by
    this function is always partitioned. Features depend on both earlier and later data, so the full
    history of that month's users is read.
    """
    month = month.replace(day=1)
    features_dir = features_dir or new_scratch_path(spark, "features")
    inputs = InputTables(spark, raw_dir, risk_config)
    is_target_month = col("month") == month
    month_snapshots_df = inputs.valid(SNAPSHOTS).filter(
        col("date").between(month, last_day(lit(month)))
    )
    backfill_df = inputs.matrix(month_snapshots_df.select("user_id").distinct()).filter(
        is_target_month
    )

    RefreshState(spark, features_dir).withdraw()
    table = get_feature_table(spark, features_dir)
    if table.is_built() and not table.partitioning:
        other_months_df = table.read_for_update().filter(~is_target_month)
        table.rewrite_in_order(other_months_df.unionByName(materialize(backfill_df)))
    else:
        table = get_feature_table(spark, features_dir, by_month=True)
        table.overwrite_partitions(backfill_df, [month.isoformat()])
    return table.read().filter(is_target_month)


def _build_matrix_with_quarantine(
    inputs: InputTables, quarantine_dir: str
) -> DataFrame:
    """Materialize the matrix, and write invalid raw rows and date gaps to ``quarantine_dir``.

    The feature aggregation already scans every valid snapshot date, so it also collects those dates
    for gap detection.
    """

    def build_matrix() -> DataFrame:
        matrix_df = materialize(inputs.matrix(days_present=days_present()))
        report_gaps(
            inputs.raw(SNAPSHOTS),
            SNAPSHOTS,
            quarantine_dir,
            explode_present_dates(matrix_df, "user_id"),
        )
        return matrix_df.drop("days_present")

    quarantine_tasks = [
        partial(quarantine, inputs.raw(spec), spec, quarantine_dir)
        for spec in RAW_TABLES
    ]
    gap_tasks = [
        partial(report_gaps, inputs.raw(spec), spec, quarantine_dir)
        for spec in RAW_TABLES
        if spec != SNAPSHOTS
    ]
    return run_concurrently(
        inputs.spark, [build_matrix, *quarantine_tasks, *gap_tasks]
    )[0]


def _validate_matrix(matrix_df: DataFrame, strict: bool) -> dict:
    """Log and return the matrix's counts, null rate and failed checks, computed in a single pass."""
    require_columns(matrix_df, FEATURE_MATRIX)
    rules = FEATURE_MATRIX.rules
    violation_counts = array(*[expr(f"count_if({rule.broken})") for rule in rules])
    summary = (
        summarize_feature_matrix(matrix_df, broken=violation_counts).first().asDict()
    )
    rule_counts = zip(rules, summary.pop("broken"), strict=True)
    failed_checks = {
        rule.name: count
        for rule, count in rule_counts
        if count or not summary["n_rows"]
    }
    *size_stats, null_pct = summary.values()
    logger.info(
        "Feature matrix: %d rows, %d users, %d months, %.1f%% nulls",
        *size_stats,
        null_pct or 0,
    )
    if failed_checks:
        error = DataQualityError(FEATURE_MATRIX.name, failed_checks)
        if strict:
            raise error
        logger.warning("%s", error)
    return summary | {"failed_checks": failed_checks}
