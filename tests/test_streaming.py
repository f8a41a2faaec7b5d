"""Tests that live tables give the same results regardless of batching, redelivery or restarts."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from foliomill.plans.inputs import InputTables
from foliomill.sources.changelog import ChangeLog
from foliomill.sources.parquet import write_table
from foliomill.sources.tables import MARKET, RAW_TABLES, SNAPSHOTS, STATES
from foliomill.streaming import live_tables, replays
from foliomill.streaming.feed import (
    DEFAULT_REPLAY_CONFIG,
    ReplayConfig,
    read_landing_stream,
    replay_table,
)
from tests.awkward import make_edge_case_tables
from tests.compare import assert_same_rows, run_reference_sql, started_ahead
from tests.rows import (
    make_account_snapshots,
    arrival_time,
    to_arrow_table,
    make_bar,
    days,
    make_df,
    label,
    month,
    make_label_history,
    snapshot,
    get_file_mtimes,
    weekdays,
    write_tables,
)

REFERENCE_SQL_BY_TABLE = {
    live_tables.CurrentSnapshots: "current_snapshots",
    live_tables.FeedQuality: "feed_quality",
    live_tables.MonthToDateFeatures: "month_to_date_features",
    live_tables.DepositAlerts: "deposit_alerts",
    live_tables.LatestRisk: "latest_risk",
    live_tables.TradingSessions: "trading_spells",
    live_tables.ArchetypeTransitionCounts: "monthly_move_counts",
}
LIVE_TABLE_BY_REPLAY = {
    replays.stream_snapshot_upsert: live_tables.CurrentSnapshots,
    replays.stream_feed_quality: live_tables.FeedQuality,
    replays.stream_portfolio_features: live_tables.MonthToDateFeatures,
    replays.stream_deposit_alerts: live_tables.DepositAlerts,
    replays.stream_latest_risk: live_tables.LatestRisk,
    replays.stream_trading_spells: live_tables.TradingSessions,
    replays.stream_archetype_moves: live_tables.ArchetypeTransitionCounts,
}
CORRECTION_ARRIVAL = {"received_at": arrival_time(month(30))}


@pytest.fixture(scope="module")
def interrupted(request, spark, awkward_dir, tmp_path_factory):
    """Stream shuffled rows into each table, fail between a batch and its commit, then resume."""
    root = tmp_path_factory.mktemp("streams")

    def run_with_restart(table_cls):
        landing_dir = root / f"{table_cls.name}-feed"
        landing_dir.mkdir()
        rows = make_edge_case_tables()[table_cls.spec.name]
        for i, chunk in enumerate((rows[:100], rows[100:-15], rows[-15:])):
            pq.write_table(
                to_arrow_table(table_cls.spec, chunk), landing_dir / f"{i}.parquet"
            )
        stream_df = read_landing_stream(
            spark, str(landing_dir), table_cls.spec, files_per_batch=1
        )
        extra_args = (
            [InputTables(spark, awkward_dir).calendar]
            if table_cls is live_tables.LatestRisk
            else []
        )
        failing_table, resumed_table = (
            table_cls(spark, str(root), *extra_args) for _ in range(2)
        )

        def apply_then_fail(batch_df, batch_id):
            table_cls.apply(failing_table, batch_df, batch_id)
            if batch_id == 1:
                raise InterruptedError

        failing_table.apply = apply_then_fail
        with pytest.raises(StreamingQueryException, match="InterruptedError"):
            failing_table.catch_up(stream_df)
        return resumed_table.catch_up(stream_df).toArrow()

    with started_ahead(request, "kind", run_with_restart) as futures:
        yield futures


@pytest.mark.parametrize("kind", REFERENCE_SQL_BY_TABLE)
def test_resumed_stream_has_no_missing_or_duplicate_rows(
    kind, interrupted, awkward_dir
):
    assert_same_rows(
        interrupted[kind].result(),
        run_reference_sql(REFERENCE_SQL_BY_TABLE[kind], awkward_dir),
    )


@pytest.fixture(scope="module")
def grown(request, spark, tmp_path_factory):
    """Collect each job's output and its reference SQL result after each of three files arrives."""
    root = tmp_path_factory.mktemp("growing")

    def run_incrementally(job):
        table_cls = LIVE_TABLE_BY_REPLAY[job]
        tables = make_edge_case_tables()
        data_dir = root / table_cls.name
        landing_dir = data_dir / f"{table_cls.spec.name}.parquet"
        landing_dir.mkdir(parents=True)
        for spec in (spec for spec in RAW_TABLES if spec is not table_cls.spec):
            pq.write_table(
                to_arrow_table(spec, tables[spec.name]),
                data_dir / f"{spec.name}.parquet",
            )
        result_pairs = []
        for i in range(3):
            chunk = to_arrow_table(table_cls.spec, tables[table_cls.spec.name][i::3])
            pq.write_table(chunk, landing_dir / f"{i}.parquet")
            result = job(
                spark,
                str(data_dir),
                str(data_dir / "out"),
                replay=ReplayConfig(spans=1),
            ).toArrow()
            result_pairs.append(
                (
                    result,
                    run_reference_sql(REFERENCE_SQL_BY_TABLE[table_cls], str(data_dir)),
                )
            )
        return result_pairs

    with started_ahead(request, "job", run_incrementally) as futures:
        yield futures


@pytest.mark.parametrize("job", LIVE_TABLE_BY_REPLAY)
def test_replay_processes_new_files_incrementally(job, grown):
    for result, expected in grown[job].result():
        assert_same_rows(result, expected)


def test_latest_risk_includes_snapshot_once_benchmark_bar_arrives(spark, tmp_path):
    dates = weekdays(month(0), 40)
    snapshots = make_account_snapshots("a", dates, [100.0 + i % 7 for i in range(40)])
    bars = [make_bar("SPY", day, 50.0 + i % 5) for i, day in enumerate(dates)]
    data_dir = write_tables(
        tmp_path / "in", portfolio_snapshots=snapshots, market_data=bars[:35]
    )
    assert (
        replays.stream_latest_risk(spark, data_dir, str(tmp_path)).first().date
        == dates[34]
    )
    pq.write_table(
        to_arrow_table(MARKET, bars), tmp_path / "in" / "market_data.parquet"
    )
    resumed_df = replays.stream_latest_risk(spark, data_dir, str(tmp_path))
    assert resumed_df.first().date == dates[-1]
    assert_same_rows(resumed_df, run_reference_sql("latest_risk", data_dir))


def test_small_batch_appends_rows_without_rewriting_files(spark, tmp_path):
    sessions = live_tables.TradingSessions(spark, str(tmp_path), buckets=4)
    initial_rows = [
        snapshot(f"user {i}", month(i % 3), num_trades_today=1) for i in range(60)
    ]
    sessions.apply(make_df(spark, SNAPSHOTS, initial_rows), 0)
    mtimes_before = get_file_mtimes(tmp_path)
    sessions.apply(
        make_df(spark, SNAPSHOTS, [snapshot("user 7", month(2), num_trades_today=1)]), 1
    )
    assert mtimes_before.items() < get_file_mtimes(tmp_path).items()
    new_files = get_file_mtimes(tmp_path).keys() - mtimes_before.keys()
    assert [pq.read_metadata(file).num_rows for file in new_files] == [1, 1]


def test_correction_retracts_next_alert_across_long_gap(spark, tmp_path):
    alerts = live_tables.DepositAlerts(spark, str(tmp_path))
    first = date(2022, 1, 31)
    second = date(2022, 5, 9)
    third = date(2022, 9, 1)

    def apply_and_collect(*rows):
        alerts.apply(make_df(spark, SNAPSHOTS, rows), 0)
        return alerts.read().select("date", "previous_date").collect()

    assert apply_and_collect(
        snapshot("a", first, 100.0), snapshot("a", third, 150.0)
    ) == [(third, first)]
    assert apply_and_collect(snapshot("a", first, 149.0, **CORRECTION_ARRIVAL)) == []
    assert apply_and_collect(snapshot("a", second, 0.0), snapshot("a", first, 1.0)) == [
        (third, second)
    ]


def test_late_and_corrected_trades_merge_and_split_sessions(spark, tmp_path):
    sessions = live_tables.TradingSessions(spark, str(tmp_path))
    first, middle, last = days(month(0), 3, step=30)

    def apply_and_collect(*rows):
        sessions.apply(make_df(spark, SNAPSHOTS, rows), 0)
        return sorted(
            sessions.read().select("first_trade", "last_trade", "went_quiet").collect()
        )

    split_sessions = [(first, first, True), (last, last, False)]
    assert (
        apply_and_collect(
            *[snapshot("a", day, num_trades_today=1) for day in (first, last)]
        )
        == split_sessions
    )
    assert apply_and_collect(snapshot("a", middle, num_trades_today=2)) == [
        (first, last, False)
    ]
    assert (
        apply_and_collect(snapshot("a", middle, **CORRECTION_ARRIVAL)) == split_sessions
    )


def rows_read_per_batch(table, batches, landing_dir) -> list[int]:
    """Stream batches into a live table and return their input row counts, including rescans."""
    landing_dir.mkdir()
    stream_df = read_landing_stream(table.spark, str(landing_dir), SNAPSHOTS)
    counts = []
    for i, rows in enumerate(batches):
        pq.write_table(to_arrow_table(SNAPSHOTS, rows), landing_dir / f"{i}.parquet")
        query = table.start(stream_df, availableNow=True)
        query.awaitTermination()
        counts.append(sum(progress.numInputRows for progress in query.recentProgress))
    return counts


def test_sessions_scan_batch_once_and_look_up_only_reopened_months(
    spark, tmp_path, monkeypatch
):
    original_lookup = ChangeLog.lookup
    requested_keys = []

    def spy_lookup(log, keys_df, on):
        if "month" in on:
            requested_keys.extend(keys_df.select(*on).collect())
        return original_lookup(log, keys_df, on)

    monkeypatch.setattr(ChangeLog, "lookup", spy_lookup)
    rows = [snapshot("a", day, num_trades_today=1) for day in days(month(0), 70)]
    batches = [rows[:40], [*rows[40:], snapshot("b", month(1))]]
    sessions = live_tables.TradingSessions(spark, str(tmp_path))
    assert rows_read_per_batch(sessions, batches, tmp_path / "feed") == [40, 31]
    assert requested_keys == [("a", month(1))]
    assert sessions.read().select("user_id", "trade_days").collect() == [("a", 70)]


def test_sessions_handle_invalid_rows_duplicates_and_failure_after_history_write(
    spark, tmp_path
):
    invalid_rows = [
        snapshot(None, month(0), num_trades_today=1),
        snapshot("a", None, num_trades_today=1),
        snapshot("a", month(0), num_trades_today=None, **CORRECTION_ARRIVAL),
    ]
    duplicate_rows = [
        snapshot("a", month(0), num_trades_today=2),
        snapshot("idle", month(0)),
    ] * 2
    retried_rows = [snapshot("a", month(i), num_trades_today=1) for i in (0, 3, 3)]
    sessions = live_tables.TradingSessions(spark, str(tmp_path))
    for rows in (invalid_rows, duplicate_rows + invalid_rows, []):
        sessions.apply(make_df(spark, SNAPSHOTS, rows), 0)
    sessions._record(make_df(spark, SNAPSHOTS, retried_rows), "num_trades_today")
    sessions.apply(make_df(spark, SNAPSHOTS, retried_rows), 1)
    assert sorted(sessions.read().collect()) == [
        ("a", month(0), month(0), 1, 2, True),
        ("a", month(3), month(3), 1, 1, False),
    ]


def test_latest_risk_scans_batch_once_and_needs_only_retained_balances(spark, tmp_path):
    dates = days(month(0), 200)
    bars = [
        make_bar("SPY", day, 50.0 + i % 11)
        for i, day in enumerate(dates)
        if day.weekday() < 5
    ]
    rows = make_account_snapshots("a", dates, [100.0 + i % 13 for i in range(200)])
    invalid_rows = [
        snapshot(None, dates[9]),
        snapshot("a", None),
        snapshot("a", dates[-1], None),
    ]
    weekend_only = snapshot("b", date(2022, 1, 8))
    revisions = [
        snapshot("a", dates[150], 0.0, **CORRECTION_ARRIVAL),
        snapshot("a", dates[151], 1.0),
    ]
    batches = [
        invalid_rows,
        [*rows[:170], *rows[160:170], weekend_only],
        rows[165:] + revisions,
    ]
    all_rows = [row for batch in batches for row in batch]
    data_dir = write_tables(
        tmp_path / "in", portfolio_snapshots=all_rows, market_data=bars
    )

    latest_risk = live_tables.LatestRisk(
        spark, str(tmp_path), InputTables(spark, data_dir).calendar
    )
    assert rows_read_per_batch(latest_risk, batches, tmp_path / "feed") == list(
        map(len, batches)
    )
    assert_same_rows(latest_risk.read(), run_reference_sql("latest_risk", data_dir))


def test_upsert_and_read_skips_files_from_earlier_upserts(spark, tmp_path):
    path = str(tmp_path / "with space")
    history = ChangeLog.of_feed(spark, path, SNAPSHOTS, ["aum"], compact_every=2)

    def upsert_and_collect_ids(user_id):
        upserted_df = history.upsert_and_read(
            make_df(spark, SNAPSHOTS, [snapshot(user_id, month(0))])
        )
        return [row.user_id for row in upserted_df.collect()]

    assert upsert_and_collect_ids("first") == ["first"]
    assert upsert_and_collect_ids("compacted") == ["compacted"]
    # Deliberately corrupt the existing files so that reading any of them would fail.
    for file in get_file_mtimes(path):
        file.write_bytes(b"not Parquet")
    assert upsert_and_collect_ids("last") == ["last"]


def test_label_correction_updates_both_adjacent_transitions(spark, tmp_path):
    transitions = live_tables.ArchetypeTransitionCounts(spark, str(tmp_path))
    transitions.apply(
        make_df(spark, STATES, make_label_history("a", *["casual"] * 4)), 0
    )
    for _ in range(2):
        transitions.apply(
            make_df(
                spark, STATES, [label("a", month(1), "active", **CORRECTION_ARRIVAL)]
            ),
            1,
        )
    assert sorted(transitions.read().collect()) == [
        (month(1), "casual", "active", 1),
        (month(2), "active", "casual", 1),
        (month(3), "casual", "casual", 1),
    ]


def test_compaction_drops_superseded_rows_from_history(spark, tmp_path):
    history = ChangeLog.of_feed(
        spark, str(tmp_path / "log"), SNAPSHOTS, ["aum"], compact_every=3
    )
    row_counts = []
    for row in [
        snapshot("a", month(0), 2.0, **CORRECTION_ARRIVAL),
        *[snapshot("a", month(0), 9.0)] * 2,
    ]:
        history.upsert(make_df(spark, SNAPSHOTS, [row]))
        row_counts.append(history.stored.read().count())
    assert row_counts == [1, 2, 1]
    assert history.read().first().aum == 2.0


def test_invalid_rows_are_quarantined_once(spark, tmp_path):
    snapshots = live_tables.CurrentSnapshots(spark, str(tmp_path))
    for _ in range(2):
        snapshots.apply(make_df(spark, SNAPSHOTS, [snapshot("a", month(0), -1.0)]), 4)
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantined_snapshots.parquet"))
    assert quarantined_df.select("batch", "broken_rules").collect() == [
        (4, "range:aum")
    ]
    assert snapshots.read().isEmpty()


def collect_replay_batches(
    spark, data_dir, work_dir, replay_config=DEFAULT_REPLAY_CONFIG
) -> list[list]:
    """Replay the labels table and return the arrival times in each micro-batch."""
    batches = []
    query = (
        replay_table(spark, data_dir, STATES, str(work_dir / "spans"), replay_config)
        .writeStream.option("checkpointLocation", str(work_dir / "checkpoint"))
        .foreachBatch(
            lambda batch_df, _: batches.append(
                [row.received_at for row in batch_df.collect()]
            )
        )
    )
    query.trigger(availableNow=True).start().awaitTermination()
    return batches


def test_single_file_is_replayed_in_arrival_order(spark, awkward_dir, tmp_path):
    first, second, third = collect_replay_batches(
        spark, awkward_dir, tmp_path / "with space"
    )
    assert max(first) < min(second) and max(second) < min(third)


def test_replay_without_spans_reads_table_in_place(spark, tmp_path):
    labels_df = make_df(spark, STATES, make_label_history("a", *["casual"] * 12))
    write_table(labels_df.repartitionByRange(6, "month"), str(tmp_path), STATES.name)
    source_mtimes = get_file_mtimes(tmp_path)
    in_place_config = ReplayConfig(
        spans=None, batch_bytes=2 * max(file.stat().st_size for file in source_mtimes)
    )
    batches = collect_replay_batches(spark, str(tmp_path), tmp_path, in_place_config)
    assert [len(batch) for batch in batches] == [4, 4, 4]
    assert get_file_mtimes(tmp_path) == source_mtimes
    with pytest.raises(ValueError, match="can't go on with"):
        collect_replay_batches(spark, str(tmp_path), tmp_path)


def test_replay_into_same_directory_is_idempotent(spark, awkward_dir, tmp_path):
    replays.stream_feed_quality(spark, awkward_dir, str(tmp_path))
    rerun_df = replays.stream_feed_quality(spark, awkward_dir, str(tmp_path))
    assert_same_rows(rerun_df, run_reference_sql("feed_quality", awkward_dir))


def test_replay_ingests_only_new_rows_from_rewritten_file(spark, tmp_path):
    rows = make_account_snapshots("a", days(month(0), 6), [1.0] * 6)
    for file_rows in (rows[:4], rows + rows[:1]):
        data_dir = write_tables(tmp_path / "in", portfolio_snapshots=file_rows)
        result_df = replays.stream_feed_quality(spark, data_dir, str(tmp_path))
        assert_same_rows(result_df, run_reference_sql("feed_quality", data_dir))
