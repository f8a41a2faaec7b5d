"""Upsert restated snapshots and refreshed prices into the validated tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from foliomill.operators.imports import coerce_imports, raise_on_bad_casts
from foliomill.operators.validation import filter_valid_rows
from foliomill.operators.versions import get_current_rows, deduplicate_by_key
from foliomill.plans.ingestion.downloads import prices_wide_to_long
from foliomill.plans.ingestion.loading import quarantine
from foliomill.session import run_concurrently
from foliomill.sources.files import join, table_path
from foliomill.sources.parquet import read_table
from foliomill.sources.scratch import materialize, new_scratch_path
from foliomill.sources.stored import StoredTable
from foliomill.sources.tables import MARKET, SNAPSHOT_IMPORTS, SNAPSHOTS, PanelSpec


def coerce_snapshot_imports(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Cast the string-typed snapshot imports to their declared types and flag failed casts.

    With ``strict``, a failed cast raises ``DataQualityError``.
    """
    coerced_df = coerce_imports(read_table(spark, data_dir, SNAPSHOT_IMPORTS)).drop(
        "as_delivered"
    )
    if strict:
        raise_on_bad_casts(coerced_df)
    return coerced_df


def merge_snapshot_imports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the current snapshots, then upsert the latest valid import per user and date.

    Invalid imports are quarantined along with their original string values.
    """
    imports_df = materialize(
        coerce_imports(read_table(spark, data_dir, SNAPSHOT_IMPORTS))
    )
    return _merge(spark, data_dir, output_dir, SNAPSHOTS, imports_df, "import_id")


def merge_price_sheets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the current price bars, then upsert the latest valid sheet row per ticker and date."""
    prices_df = prices_wide_to_long(spark, data_dir)
    return _merge(spark, data_dir, output_dir, MARKET, prices_df, "download_id")


def _merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    spec: PanelSpec,
    source_df: DataFrame,
    sequence_col: str,
) -> DataFrame:
    """Write the target table, then upsert the valid source row with the highest sequence per key.

    The ``action`` column records whether each row was ``inserted``, ``updated`` or ``kept``.
    """
    output_dir = output_dir or new_scratch_path(spark, "merged")
    schema = f"{spec.schema(spec.content)}, action string"
    table = StoredTable(spark, table_path(output_dir, spec.name), schema, spec.key)
    target_df = get_current_rows(read_table(spark, data_dir, spec), spec, spec.measures)
    run_concurrently(
        spark,
        [
            partial(table.overwrite, target_df.withColumn("action", lit("kept"))),
            partial(quarantine, source_df, spec, join(output_dir, "quarantine")),
        ],
    )

    latest_df = deduplicate_by_key(
        filter_valid_rows(source_df, spec), spec.key, [sequence_col, *spec.measures]
    )
    updates_df = materialize(
        latest_df.select(*spec.content, lit("inserted").alias("action"))
    )
    table.upsert(updates_df, if_matched={"action": lit("updated")})
    return table.read()
