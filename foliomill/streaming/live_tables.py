"""Tables maintained incrementally by a stream.

Applying a micro-batch is idempotent and order-independent. Together with the checkpoint, this
lets a stopped stream resume without losing or duplicating rows.
Each table is an append-only ``ChangeLog``: a batch appends changed rows and rewrites nothing.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    explode,
    inline,
    lag,
    lead,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from foliomill.domain import (
    PORTFOLIO_FEATURES,
    DEFAULT_RISK_CONFIG,
    ROLLING_FEATURES,
    USER_BUCKETS,
    USER_MONTH_KEY,
    RiskConfig,
)
from foliomill.functions.dates import utc_date
from foliomill.operators import behavior, risk, signals, validation
from foliomill.operators.benchmark import attach_benchmark
from foliomill.operators.matrix import FEATURE_INPUTS
from foliomill.operators.portfolio import portfolio_features
from foliomill.operators.transitions import monthly_move_counts
from foliomill.operators.versions import (
    get_current_rows,
    get_precedence_columns,
    compute_fingerprint,
    deduplicate_by_key,
)
from foliomill.sources import files
from foliomill.sources.changelog import ChangeLog
from foliomill.sources.scratch import materialize, create_small_df
from foliomill.sources.stored import (
    MONTH_PARTITIONING,
    PartitionSpec,
    user_bucket_partitioning,
)
from foliomill.sources.tables import FEATURE_MATRIX, SNAPSHOTS, STATES, PanelSpec


class LiveTable(ABC):
    """Base class for a stored table updated from a stream of ``spec`` rows.

    ``folder`` holds the table itself as ``<name>.parquet``, the stream's checkpoint and any
    history the table needs.
    """

    name: str
    schema: str
    key: Sequence[str]
    precedence: Sequence[str] = ()
    spec: PanelSpec = SNAPSHOTS
    partitioning: PartitionSpec | None = MONTH_PARTITIONING

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        path = files.table_path(folder, self.name)
        self.table = ChangeLog(
            spark, path, self.schema, self.key, self.partitioning, self.precedence
        )

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the table."""

    def start(self, feed: DataFrame, **trigger_options) -> StreamingQuery:
        """Start streaming ``feed`` with the given trigger, resuming from the checkpoint."""
        return (
            feed.writeStream.outputMode("update")
            .foreachBatch(self.apply)
            .option(
                "checkpointLocation", files.join(self.folder, f"{self.name}.checkpoint")
            )
            .trigger(**trigger_options)
            .start()
        )

    def catch_up(self, feed: DataFrame) -> DataFrame:
        """Process all available data in ``feed``, stop, and return the table."""
        self.start(feed, availableNow=True).awaitTermination()
        return self.read()

    def read(self) -> DataFrame:
        return self.table.read()

    def _history(self, *columns: str) -> ChangeLog:
        path = files.table_path(self.folder, f"{self.name}_history")
        return ChangeLog.of_feed(self.spark, path, self.spec, columns)

    def _record(
        self, batch_df: DataFrame, *columns: str
    ) -> tuple[ChangeLog, DataFrame]:
        """Upsert a batch into the history. Return the history and the batch's rows as stored."""
        history = self._history(*columns)
        latest_df = get_current_rows(
            batch_df, self.spec, get_precedence_columns(self.spec, columns)
        )
        return history, history.upsert_and_read(latest_df)


class CurrentSnapshots(LiveTable):
    """The latest valid snapshot for each user and date. Invalid rows are quarantined."""

    name = "current_snapshots"
    schema = SNAPSHOTS.schema()
    key = SNAPSHOTS.key
    precedence = SNAPSHOTS.precedence

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        quarantine_path = files.table_path(self.folder, "quarantined_snapshots")
        invalid_df = validation.filter_invalid_rows(batch_df, SNAPSHOTS)
        invalid_df.write.parquet(
            files.join(quarantine_path, f"batch={batch_id}"), "overwrite"
        )
        self.table.upsert(get_current_rows(batch_df, SNAPSHOTS))


class FeedQuality(LiveTable):
    """Counts of total, invalid and late rows per UTC arrival date.

    Uses a streaming aggregation, since the state is only one row of counters per day.
    """

    name = "feed_quality"
    schema = "received_date date, n_rows bigint, n_invalid bigint, n_late bigint, max_delay_days int"
    key = ("received_date",)
    partitioning = None

    # A snapshot is expected to arrive overnight after its snapshot date.
    USUAL_DELAY_DAYS = 1

    def start(self, feed: DataFrame, **trigger_options) -> StreamingQuery:
        delay_days = datediff(utc_date("received_at"), "date")
        daily_stats_df = feed.groupBy(
            utc_date("received_at").alias("received_date")
        ).agg(
            count("*").alias("n_rows"),
            count_if(validation.is_invalid(SNAPSHOTS)).alias("n_invalid"),
            count_if(delay_days > self.USUAL_DELAY_DAYS).alias("n_late"),
            F.max(delay_days).alias("max_delay_days"),
        )
        return super().start(daily_stats_df, **trigger_options)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df)


class MonthToDateFeatures(LiveTable):
    """Portfolio features per user and month, computed over the days received so far."""

    name = "portfolio_features"
    schema = (
        f"{FEATURE_MATRIX.schema([*USER_MONTH_KEY, *PORTFOLIO_FEATURES])}, "
        "n_days bigint, last_date date"
    )
    key = USER_MONTH_KEY

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        history, upserted_df = self._record(batch_df, *FEATURE_INPUTS)
        daily_df = history.lookup(_distinct_user_months(upserted_df), USER_MONTH_KEY)
        self.table.upsert(
            portfolio_features(daily_df, n_days=count("*"), last_date=F.max("date"))
        )


class DepositAlerts(LiveTable):
    """Alerts for deposit-like balance jumps, retracted if a later row invalidates them.

    A change to a month can affect its own alerts and the first alert of the user's next month with
    data, regardless of the gap. Every user-month is stored, even without alerts, so that the next
    month can be looked up.
    """

    name = "deposit_alerts"
    schema = (
        "user_id string, month date, "
        "alerts array<struct<date: date, aum: double, previous_date: date, previous_aum: double>>"
    )
    key = USER_MONTH_KEY

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        history, upserted_df = self._record(batch_df, "aum")
        months_df = self._months_to_read(_distinct_user_months(upserted_df))
        alert = struct("date", "aum", "previous_date", "previous_aum")
        daily_df = signals.with_daily_returns(history.lookup(months_df, USER_MONTH_KEY))
        alerts = collect_list(when(col("is_deposit"), alert)).alias("alerts")
        alerts_df = signals.by_month(daily_df).agg(alerts)
        self.table.upsert(
            alerts_df.join(months_df.filter("stale"), list(USER_MONTH_KEY), "left_semi")
        )

    def read(self) -> DataFrame:
        return super().read().select("user_id", inline("alerts"))

    def _months_to_read(self, changed_df: DataFrame) -> DataFrame:
        """Return the user-months with ``stale`` alerts, plus the user-month preceding each."""
        window = signals.monthly_window()
        return materialize(
            self.table.lookup(changed_df, ["user_id"])
            .select(*USER_MONTH_KEY, lit(False).alias("changed"))
            .unionByName(changed_df.withColumn("changed", lit(True)))
            .groupBy(*USER_MONTH_KEY)
            .agg(bool_or("changed").alias("changed"))
            .withColumn(
                "stale", col("changed") | lag("changed", default=False).over(window)
            )
            .withColumn(
                "needed", col("stale") | lead("stale", default=False).over(window)
            )
            .filter("needed")
        )


class LatestRisk(LiveTable):
    """Each account's Sharpe, Sortino and beta as of its latest trading day.

    Each user's row also stores all balances since the start of the longest window, including days
    without a benchmark bar. Balances and bars are inserted or updated but never deleted, so an
    older balance can't re-enter the window. ``calendar_loader`` is called for every batch, and a
    new or corrected bar triggers a recompute for users with balances on or after its date.
    """

    name = "latest_risk"
    schema = (
        f"user_id string, date date, {FEATURE_MATRIX.schema(ROLLING_FEATURES)}, last_seen date, "
        "balances array<struct<date: date, received_at: timestamp, aum: double>>"
    )
    key = ("user_id",)

    BALANCE = ("date", "received_at", "aum")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        calendar_loader: Callable[[], DataFrame],
        terms: RiskConfig = DEFAULT_RISK_CONFIG,
        buckets: int = USER_BUCKETS,
    ):
        self.partitioning = user_bucket_partitioning(buckets)
        super().__init__(spark, folder)
        self.calendar = calendar_loader
        self.terms = terms
        self._applied_calendar = files.join(folder, f"{self.name}_calendar.json")

    def start(self, feed: DataFrame, **trigger_options) -> StreamingQuery:
        """Apply bars received since the last run, even without new snapshots, then start."""
        if self.table.stored.is_built():
            self.apply(create_small_df(self.spark, [], SNAPSHOTS.schema()), 0)
        return super().start(feed, **trigger_options)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        calendar_df = self.calendar()
        benchmark_returns = {
            str(row.date): row.benchmark_return for row in calendar_df.collect()
        }
        applied_returns = files.read_json(self.spark, self._applied_calendar) or {}
        valid_df = validation.filter_valid_rows(batch_df, SNAPSHOTS).select(
            "user_id", *self.BALANCE
        )
        incoming_df = materialize(self._latest(valid_df))
        users_df = incoming_df.select("user_id")
        if changed_returns := benchmark_returns.items() ^ applied_returns.items():
            is_affected = col("last_seen") >= min(day for day, _ in changed_returns)
            all_users_df = self.table.stored.read_for_update()
            users_df = users_df.union(
                all_users_df.filter(is_affected).select("user_id")
            )

        existing_df = self.table.lookup(materialize(users_df.distinct()), self.key)
        versions_df = existing_df.select("user_id", inline("balances")).unionByName(
            incoming_df
        )
        # Each day has at most two versions here, so shuffling by user is safe even for hot keys.
        retained_df = materialize(
            self._balances(
                self._latest(versions_df.repartition("user_id")), calendar_df
            )
        )
        daily_df = retained_df.select("user_id", inline("balances"))
        returns_df = risk.trading_day_returns(daily_df, calendar_df, self.terms)
        metrics_df = risk.latest_risk(returns_df, self.terms)
        self.table.upsert(retained_df.join(metrics_df, "user_id", "left"))
        files.write_json(self.spark, self._applied_calendar, benchmark_returns)

    def read(self) -> DataFrame:
        return super().read().dropna(subset="date").drop("last_seen", "balances")

    @staticmethod
    def _latest(balances_df: DataFrame) -> DataFrame:
        return deduplicate_by_key(balances_df, SNAPSHOTS.key, ["received_at", "aum"])

    def _balances(self, daily_df: DataFrame, calendar_df: DataFrame) -> DataFrame:
        """Collect each user's balances from the trading day before the longest window onward."""
        # Count later trading days as total minus running count, to reuse the existing date sort.
        window = signals.daily_window()
        trading_days = count("benchmark_return")
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        age = trading_days.over(full_window) - trading_days.over(
            signals.cumulative_frame(window)
        )
        return (
            attach_benchmark(daily_df, calendar_df)
            .withColumn("age", age)
            .filter(col("age") <= max(self.terms.ratio_window, self.terms.beta_window))
            .groupBy("user_id")
            .agg(
                F.max("date").alias("last_seen"),
                collect_list(struct(*self.BALANCE)).alias("balances"),
            )
        )


class TradingSessions(LiveTable):
    """Each user's trading sessions, stored with the monthly summaries they are derived from.

    A new user-month is aggregated from the batch alone. Only months that already have a stored
    summary (``reopened``) are recomputed from the history.
    """

    name = "trading_spells"
    schema = (
        "user_id string, spells array<struct<first_trade: date, last_trade: date, "
        "trade_days: bigint, n_trades: bigint, went_quiet: boolean>>, "
        "months array<struct<month: date, first_trade: date, last_trade: date, "
        "trade_days: bigint, n_trades: bigint, last_seen: date>>"
    )
    key = ("user_id",)

    def __init__(self, spark: SparkSession, folder: str, buckets: int = USER_BUCKETS):
        self.partitioning = user_bucket_partitioning(buckets)
        super().__init__(spark, folder)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        monthly_df = self._months(*self._record(batch_df, "num_trades_today"))
        # Both sides of the join reuse this shuffle, as long as both have the join's null filter.
        monthly_df = monthly_df.filter(col("user_id").isNotNull()).repartition(
            "user_id"
        )
        sessions_df = _collect_rows_by_user(
            behavior.trading_spells(monthly_df), "spells"
        )
        self.table.upsert(
            _collect_rows_by_user(monthly_df, "months").join(
                sessions_df, "user_id", "left"
            )
        )

    def read(self) -> DataFrame:
        return super().read().select("user_id", inline("spells"))

    def _months(self, history: ChangeLog, upserted_df: DataFrame) -> DataFrame:
        """Return up-to-date summaries of all months for the users in ``upserted_df``."""
        changed_df = materialize(behavior.aggregate_monthly_trading(upserted_df))
        existing_df = self.table.lookup(changed_df, self.key).select(
            "user_id", inline("months")
        )
        # A month that isn't reopened has a single summary row, so max returns it unchanged.
        agg_exprs = [
            F.max(name).alias(name)
            for name in changed_df.columns
            if name not in USER_MONTH_KEY
        ]
        merged_df = materialize(
            changed_df.unionByName(existing_df)
            .groupBy(*USER_MONTH_KEY)
            .agg((count("*") > 1).alias("reopened"), *agg_exprs)
        )
        recomputed_df = behavior.aggregate_monthly_trading(
            history.lookup(merged_df.filter("reopened"), USER_MONTH_KEY)
        )
        return (
            merged_df.filter("NOT reopened").drop("reopened").unionByName(recomputed_df)
        )


class ArchetypeTransitionCounts(LiveTable):
    """Monthly counts of archetype transitions, updated from new and corrected labels.

    Each batch subtracts the old transitions adjacent to its labels and adds the new ones. All
    counts (at most 16 per month) are stored in a single row with the fingerprint of the last
    applied batch. That row is written before the batch is upserted into the history, so a retried
    batch isn't double-counted.
    """

    name = "archetype_moves"
    schema = (
        "feed string, batch string, "
        "counts array<struct<month: date, from_state: string, to_state: string, n: bigint>>"
    )
    key = ("feed",)
    spec = STATES
    partitioning = None

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        history = self._history("archetype")
        precedence = get_precedence_columns(STATES, ["archetype"])
        incoming_df = materialize(get_current_rows(batch_df, STATES, precedence))
        fingerprint = compute_fingerprint(incoming_df)
        existing_df = materialize(self.table.read())
        if existing_df.filter(col("batch") == fingerprint).isEmpty():
            affected_months = explode(
                array(*[add_months("month", offset) for offset in (-1, 0, 1)])
            )
            before_df = history.lookup(
                incoming_df.withColumn("month", affected_months), USER_MONTH_KEY
            )
            after_df = deduplicate_by_key(
                before_df.unionByName(incoming_df), STATES.key, precedence
            )
            counts_df = (
                existing_df.select(inline("counts"))
                .unionByName(monthly_move_counts(before_df).withColumn("n", -col("n")))
                .unionByName(monthly_move_counts(after_df))
                .groupBy("month", "from_state", "to_state")
                .agg(F.sum("n").alias("n"))
                .filter(col("n") > 0)
            )
            nested_df = counts_df.agg(
                collect_list(struct(*counts_df.columns)).alias("counts")
            )
            self.table.upsert(
                nested_df.withColumns(
                    {"feed": lit(STATES.name), "batch": lit(fingerprint)}
                )
            )
        history.upsert(incoming_df)

    def read(self) -> DataFrame:
        return super().read().select(inline("counts"))


def _distinct_user_months(daily_df: DataFrame) -> DataFrame:
    """Return the distinct ``user_id, month`` pairs as a materialized DataFrame."""
    return materialize(
        MONTH_PARTITIONING.add_to(daily_df).select(*USER_MONTH_KEY).distinct()
    )


def _collect_rows_by_user(df: DataFrame, output_column: str) -> DataFrame:
    """Group by user and collect the remaining columns into an array of structs."""
    value_columns = [column for column in df.columns if column != "user_id"]
    return df.groupBy("user_id").agg(
        collect_list(struct(*value_columns)).alias(output_column)
    )
