"""Incremental refresh state, persisted alongside the feature table."""

from dataclasses import asdict
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_timestamp, lit, unix_micros, when

from foliomill.domain import BENCHMARK_TICKER, PREDICTORS, USER_MONTH_KEY, RiskConfig
from foliomill.operators import increments
from foliomill.operators.matrix import FEATURE_INPUTS
from foliomill.operators.signals import by_month
from foliomill.operators.validation import filter_valid_rows
from foliomill.operators.versions import get_current_rows, get_precedence_columns
from foliomill.plans.inputs import InputTables
from foliomill.session import run_concurrently
from foliomill.sources import files
from foliomill.sources.changelog import ChangeLog
from foliomill.sources.scratch import materialize
from foliomill.sources.tables import FEATURE_MATRIX, MARKET, RAW_TABLES, SNAPSHOTS

SNAPSHOT_STATE_COLUMNS = get_precedence_columns(SNAPSHOTS, FEATURE_INPUTS)
EPOCH = datetime.fromtimestamp(0, UTC)


class RefreshState:
    """Store the current snapshots by month, user-month summaries and per-table watermarks.

    ``added_since`` marks the summaries that an incremental refresh added to the feature table.
    """

    def __init__(self, spark: SparkSession, features_dir: str):
        self.spark = spark
        state_dir = files.join(features_dir, f"{FEATURE_MATRIX.name}.state")
        self._marker = files.join(state_dir, "applied.json")
        days_path, months_path = (
            files.table_path(state_dir, name) for name in ("days", "months")
        )
        stats_schema = ", ".join(
            f"{name} {sql_type}"
            for name, sql_type in increments.SUMMARY_STAT_COLUMNS.items()
        )
        summary_schema = (
            f"{FEATURE_MATRIX.schema([*USER_MONTH_KEY, *PREDICTORS])}, {stats_schema}"
        )
        self.days = ChangeLog.of_feed(spark, days_path, SNAPSHOTS, FEATURE_INPUTS)
        self.months = ChangeLog(
            spark,
            months_path,
            f"{summary_schema}, added_since timestamp",
            USER_MONTH_KEY,
        )

    def cutoffs(self, risk_config: RiskConfig) -> dict[str, datetime] | None:
        """Return each table's watermark: all rows received before it have been applied.

        Return None if the state is missing, invalidated or built with a different ``risk_config``.
        """
        marker = files.read_json(self.spark, self._marker)
        if not marker or marker["terms"] != asdict(risk_config):
            return None
        return {
            name: datetime.fromisoformat(timestamp)
            for name, timestamp in marker["cutoffs"].items()
        }

    def withdraw(self) -> None:
        """Invalidate the state so the next incremental refresh rebuilds it.

        Needed when the feature table is modified outside the incremental refresh.
        """
        if files.exists(self.spark, self._marker):
            files.write_json(self.spark, self._marker, {})

    def rebuild(
        self, inputs: InputTables, since: datetime, existing: DataFrame | None
    ) -> None:
        """Rebuild the state from all ``inputs``, marking user-months not in ``existing`` as added."""
        self.withdraw()
        write_days = partial(self.days.overwrite, inputs.daily(*SNAPSHOT_STATE_COLUMNS))
        raw_tables = {spec.name: inputs.raw(spec) for spec in RAW_TABLES}
        compute_cutoffs = partial(
            _advance_cutoffs, raw_tables, dict.fromkeys(raw_tables, EPOCH)
        )
        _, calendar, cutoffs = run_concurrently(
            self.spark, [write_days, inputs.calendar, compute_cutoffs]
        )
        summaries = increments.build_monthly_summaries(
            self.days.stored.read(), calendar, inputs.terms
        )
        null_timestamp = lit(None).cast("timestamp")
        if existing is None:
            self.months.overwrite(summaries.withColumn("added_since", null_timestamp))
        else:
            self.months.overwrite(
                _with_added_since(
                    summaries, existing.withColumn("added_since", null_timestamp), since
                )
            )
        self._commit(cutoffs, inputs.terms)

    def apply(
        self, inputs: InputTables, increment: dict[str, DataFrame], since: datetime
    ) -> None:
        """Upsert the newly received rows into the state without reading any other raw snapshots."""
        snapshots = increment[SNAPSHOTS.name]
        snapshot_changes = by_month(filter_valid_rows(snapshots, SNAPSHOTS)).agg(
            F.min("date").alias("changed")
        )

        def plan_recompute() -> DataFrame:
            changed_months = materialize(
                snapshot_changes.unionByName(self._months_under(increment[MARKET.name]))
            )
            stored_summaries = self.months.lookup(changed_months, ["user_id"])
            added_since = when(count("first_date") > 0, F.max("added_since")).otherwise(
                since
            )
            return materialize(
                increments.find_months_to_recompute(
                    stored_summaries,
                    changed_months,
                    inputs.terms,
                    added_since=added_since,
                )
            )

        required_months, calendar, cutoffs, _ = run_concurrently(
            self.spark,
            [
                plan_recompute,
                inputs.calendar,
                partial(_advance_cutoffs, increment, self.cutoffs(inputs.terms)),
                partial(
                    self.days.upsert,
                    get_current_rows(snapshots, SNAPSHOTS, SNAPSHOT_STATE_COLUMNS),
                ),
            ],
        )
        daily = self.days.lookup(required_months, USER_MONTH_KEY)
        summaries = increments.build_monthly_summaries(daily, calendar, inputs.terms)
        self.months.upsert(
            summaries.join(required_months.filter("stale"), list(USER_MONTH_KEY))
        )
        self._commit(cutoffs, inputs.terms)

    def features(self) -> DataFrame:
        return increments.compute_features_from_summaries(self.months.read())

    def added(self, since: datetime) -> DataFrame:
        """Return the user-months added by the increment that starts at ``since``."""
        added_summaries = self.months.stored.read().filter(col("added_since") == since)
        return added_summaries.select(*USER_MONTH_KEY).distinct()

    def _months_under(self, bars: DataFrame) -> DataFrame:
        """Return the user-months affected by new benchmark bars, from the earliest bar's month on."""
        benchmark = filter_valid_rows(bars, MARKET).filter(
            col("ticker") == BENCHMARK_TICKER
        )
        min_date = benchmark.agg(F.min("date")).first()[0]
        is_affected = (
            col("month") >= min_date.replace(day=1) if min_date else lit(False)
        )
        months = self.months.stored.read_for_update().filter(is_affected)
        return months.select(
            *USER_MONTH_KEY, lit(min_date).cast("date").alias("changed")
        ).distinct()

    def _commit(self, cutoffs: dict[str, datetime], risk_config: RiskConfig) -> None:
        iso_cutoffs = {name: cutoff.isoformat() for name, cutoff in cutoffs.items()}
        files.write_json(
            self.spark,
            self._marker,
            {"cutoffs": iso_cutoffs, "terms": asdict(risk_config)},
        )


def _with_added_since(
    summaries: DataFrame, existing: DataFrame, since: datetime
) -> DataFrame:
    """Add ``added_since``, copied from ``existing`` or set to ``since`` for new user-months."""
    existing_months = existing.select(
        *USER_MONTH_KEY, "added_since", lit(True).alias("known")
    )
    added_since = when(col("known"), col("added_since")).otherwise(since)
    return summaries.join(existing_months, list(USER_MONTH_KEY), "left").withColumn(
        "added_since", added_since
    )


def _advance_cutoffs(
    tables: dict[str, DataFrame], before: dict[str, datetime]
) -> dict[str, datetime]:
    """Advance each table's watermark past its latest ``received_at``, ignoring future timestamps."""
    cutoffs = {}
    for name, df in tables.items():
        past_rows = df.filter(col("received_at") <= current_timestamp())
        (max_received_micros,) = past_rows.agg(
            unix_micros(F.max("received_at"))
        ).first()
        new_cutoff = (
            EPOCH
            if max_received_micros is None
            else EPOCH + timedelta(microseconds=max_received_micros + 1)
        )
        cutoffs[name] = max(before[name], new_cutoff)
    return cutoffs
