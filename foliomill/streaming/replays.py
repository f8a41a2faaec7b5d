"""Jobs that replay a stored feed into each live table.

Each job streams a raw table from ``data_dir`` in micro-batches configured by ``replay``, and
returns the live table once all available data is processed. Rerunning with the same ``output_dir``
resumes from the checkpoint and processes any new data.
"""

from functools import cache

from pyspark.sql import DataFrame, SparkSession

from foliomill.domain import DEFAULT_RISK_CONFIG, USER_BUCKETS, RiskConfig
from foliomill.plans.inputs import InputTables
from foliomill.sources.files import join
from foliomill.sources.scratch import new_scratch_path
from foliomill.streaming import live_tables
from foliomill.streaming.feed import DEFAULT_REPLAY_CONFIG, ReplayConfig, replay_table


def stream_snapshot_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    replay: ReplayConfig = DEFAULT_REPLAY_CONFIG,
) -> DataFrame:
    """Validate snapshots from the feed and upsert them into the current snapshots table."""
    return _replay_into_live_table(
        live_tables.CurrentSnapshots, spark, data_dir, output_dir, replay
    )


def stream_feed_quality(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    replay: ReplayConfig = DEFAULT_REPLAY_CONFIG,
) -> DataFrame:
    """Monitor the feed's total, invalid and late row counts per arrival date."""
    return _replay_into_live_table(
        live_tables.FeedQuality, spark, data_dir, output_dir, replay
    )


def stream_portfolio_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    replay: ReplayConfig = DEFAULT_REPLAY_CONFIG,
) -> DataFrame:
    """Update month-to-date portfolio features as snapshots and corrections arrive."""
    return _replay_into_live_table(
        live_tables.MonthToDateFeatures, spark, data_dir, output_dir, replay
    )


def stream_deposit_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    replay: ReplayConfig = DEFAULT_REPLAY_CONFIG,
) -> DataFrame:
    """Emit alerts for deposit-like balance jumps, and retract those invalidated by corrections."""
    return _replay_into_live_table(
        live_tables.DepositAlerts, spark, data_dir, output_dir, replay
    )


def stream_latest_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    terms: RiskConfig = DEFAULT_RISK_CONFIG,
    replay: ReplayConfig = DEFAULT_REPLAY_CONFIG,
    buckets: int = USER_BUCKETS,
) -> DataFrame:
    """Update each account's latest Sharpe, Sortino and beta using the stored market table."""
    calendar_loader = cache(lambda: InputTables(spark, data_dir, terms).calendar())
    options = calendar_loader, terms, buckets
    return _replay_into_live_table(
        live_tables.LatestRisk, spark, data_dir, output_dir, replay, *options
    )


def stream_trading_spells(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    replay: ReplayConfig = DEFAULT_REPLAY_CONFIG,
    buckets: int = USER_BUCKETS,
) -> DataFrame:
    """Track trading sessions, flagging those followed by over 30 inactive days as churn signals."""
    return _replay_into_live_table(
        live_tables.TradingSessions, spark, data_dir, output_dir, replay, buckets
    )


def stream_archetype_moves(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    replay: ReplayConfig = DEFAULT_REPLAY_CONFIG,
) -> DataFrame:
    """Update monthly archetype transition counts as labels arrive."""
    return _replay_into_live_table(
        live_tables.ArchetypeTransitionCounts, spark, data_dir, output_dir, replay
    )


def _replay_into_live_table(
    kind: type[live_tables.LiveTable],
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    replay: ReplayConfig,
    *options,
) -> DataFrame:
    output_dir = output_dir or new_scratch_path(spark, "stream")
    work_dir = join(output_dir, f"{kind.spec.name}.replay")
    stream_df = replay_table(spark, data_dir, kind.spec, work_dir, replay)
    return kind(spark, output_dir, *options).catch_up(stream_df)
