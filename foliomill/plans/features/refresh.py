"""Full refresh of the feature table from the landing directory, in two restartable stages."""

import logging
from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp

from foliomill.operators.sampling import sort_panel
from foliomill.plans.features.table import feature_matrix, read_features
from foliomill.plans.ingestion.downloads import Download
from foliomill.plans.ingestion.loading import copy_table
from foliomill.session import run_concurrently
from foliomill.settings import Settings
from foliomill.sources import files
from foliomill.sources.parquet import write_table
from foliomill.sources.scratch import new_scratch_path
from foliomill.sources.tables import (
    MARKET,
    PRICE_DOWNLOADS,
    RAW_TABLES,
    SNAPSHOTS,
    STATES,
    TICKER_UNIVERSE,
)

logger = logging.getLogger(__name__)

STAGES = ("ingest", "features")
LANDING_TABLES = (SNAPSHOTS, STATES, PRICE_DOWNLOADS)


def full_refresh(
    spark: SparkSession,
    landing_dir: str,
    settings: Settings | None = None,
    stages: Collection[str] = STAGES,
    strict: bool = False,
) -> DataFrame:
    """Ingest the landing tables and price downloads, then build and return the feature table.

    Use ``stages`` to run only one of the two stages. If ``settings`` is omitted, directories and
    rates are read from the environment, and relative paths resolve to a new directory under
    ``spark.checkpoint.dir``. Both stages overwrite their output, so an interrupted run is safe to
    retry.
    """
    if unknown := set(stages) - set(STAGES):
        raise ValueError(f"Unknown stages {sorted(unknown)}; choose from {STAGES}")
    settings = settings or Settings.load(new_scratch_path(spark, "refresh"))
    if "ingest" in stages:
        ingest(spark, landing_dir, settings, strict)
    if "features" in stages:
        return build_features(spark, settings, strict)
    return read_features(spark, settings.data_features_dir)


def ingest(
    spark: SparkSession, landing_dir: str, settings: Settings, strict: bool = False
) -> None:
    """Write the landed snapshots and labels, and the downloaded price bars, to the raw directory.

    A manifest in the raw directory records the path, size and modification time of every landed
    file. A rerun skips the copy if those and the settings are unchanged.
    """
    raw_dir = settings.data_raw_dir
    download_config = settings.download
    specs = (
        LANDING_TABLES
        if download_config.tickers
        else (*LANDING_TABLES, TICKER_UNIVERSE)
    )
    paths = [files.table_path(landing_dir, spec.name) for spec in specs]
    listing_tasks = [partial(files.listing, spark, path) for path in paths]
    manifest = {
        "landed": run_concurrently(spark, listing_tasks),
        "terms": repr(download_config),
        "strict": strict,
    }
    raw_tables_exist = all(
        files.exists(spark, files.table_path(raw_dir, spec.name)) for spec in RAW_TABLES
    )
    if (
        raw_tables_exist
        and files.read_json(spark, _ingest_manifest_path(raw_dir)) == manifest
    ):
        logger.info("%s already holds the landed tables", raw_dir)
        return

    download = Download(spark, landing_dir, download_config)
    bars = sort_panel(download.checked_bars(strict), *MARKET.key)
    timestamped_bars = bars.withColumn("received_at", current_timestamp())
    write_tasks = [
        *[
            partial(copy_table, spark, landing_dir, raw_dir, s.name)
            for s in (SNAPSHOTS, STATES)
        ],
        partial(write_table, timestamped_bars, raw_dir, MARKET.name),
        partial(download.report_missing, raw_dir),
    ]
    files.write_json(spark, _ingest_manifest_path(raw_dir), {})
    run_concurrently(spark, write_tasks)
    files.write_json(spark, _ingest_manifest_path(raw_dir), manifest)


def build_features(
    spark: SparkSession, settings: Settings, strict: bool = False
) -> DataFrame:
    """Build the feature table from the raw directory. Raise if the last ingest did not finish."""
    manifest_path = _ingest_manifest_path(settings.data_raw_dir)
    if files.exists(spark, manifest_path) and not files.read_json(spark, manifest_path):
        raise RuntimeError(
            f"The last ingest into {settings.data_raw_dir} did not finish"
        )
    return feature_matrix(
        spark,
        settings.data_raw_dir,
        settings.data_features_dir,
        settings.risk_free_annual_rate,
        quarantine_dir=settings.quarantine_dir,
        strict=strict,
        by_month=settings.features_by_month,
    )


def _ingest_manifest_path(raw_dir: str) -> str:
    return files.join(raw_dir, "ingest.json")
