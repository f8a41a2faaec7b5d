"""Tests for the feature table jobs: stored output, incremental refreshes and reruns."""

import json
import math
import re
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from foliomill.plans.features import refresh, table
from foliomill.plans.features.state import RefreshState
from foliomill.plans.ingestion import loading
from foliomill.plans.profiles.changes import feature_revisions
from foliomill.plans.profiles.summaries import feature_matrix_preview
from foliomill.settings import Settings
from foliomill.sources.rules import DataQualityError
from foliomill.sources.tables import FEATURE_MATRIX, SNAPSHOTS
from tests.awkward import make_edge_case_tables
from tests.compare import assert_same_rows, run_reference_sql
from tests.rows import (
    INPUT_TABLES,
    make_account_snapshots,
    arrival_time,
    to_arrow_table,
    make_bar,
    days,
    label,
    month,
    make_label_history,
    snapshot,
    get_file_mtimes,
    write_tables,
)

DAYS = days(month(0), 90)
CUTOFF = arrival_time(month(6))


def make_valid_tables() -> dict[str, list[dict]]:
    """Build three months of valid input rows for two labelled users and a benchmark."""
    sine_values = [100 + 5 * math.sin(n) for n in range(len(DAYS))]
    return {
        "portfolio_snapshots": make_account_snapshots("flat", DAYS, [50.0] * 90)
        + make_account_snapshots("wavy", DAYS, sine_values),
        "user_states": make_label_history("flat", *["casual"] * 3)
        + make_label_history("wavy", *["active"] * 3),
        "market_data": [
            make_bar("SPY", day, x)
            for day, x in zip(DAYS, sine_values)
            if day.weekday() < 5
        ],
    }


def test_strict_build_succeeds_on_valid_tables(spark, tmp_path):
    raw_dir = write_tables(tmp_path / "raw", **make_valid_tables())
    rows = table.feature_matrix(
        spark, raw_dir, str(tmp_path), 0.09, strict=True
    ).collect()
    assert [row[:2] for row in rows] == [
        (u, month(n)) for u in ("flat", "wavy") for n in range(3)
    ]
    assert rows[2].sharpe_ratio == pytest.approx(2 * -28_347_335.48)

    assert json.loads((tmp_path / "feature_matrix.json").read_text()) == {
        "n_rows": 6,
        "n_users": 2,
        "n_months": 3,
        "non_rolling_null_pct": pytest.approx(100 * 3 / 90),
        "failed_checks": {},
    }


def test_build_writes_sorted_unpartitioned_table_and_gap_reports(
    spark, awkward_dir, tmp_path
):
    no_coalesce_session = spark.newSession()
    no_coalesce_session.conf.set(
        "spark.sql.adaptive.coalescePartitions.enabled", "false"
    )
    table.feature_matrix(no_coalesce_session, awkward_dir, str(tmp_path))
    assert len(get_file_mtimes(tmp_path / "feature_matrix.parquet")) > 1
    stored = pq.read_table(tmp_path / "feature_matrix.parquet")
    assert stored.column_names == list(FEATURE_MATRIX.columns)
    assert stored.equals(
        stored.sort_by([("user_id", "ascending"), ("month", "ascending")])
    )
    gap_counts = [
        pq.read_table(path).num_rows
        for path in tmp_path.glob("quarantine/*_gaps.parquet")
    ]
    assert sum(gap_counts) == run_reference_sql("date_gaps", awkward_dir).num_rows > 0


def test_snapshot_gap_detection_needs_no_extra_scan(spark, tmp_path, monkeypatch):
    original_date_gaps = loading.date_gaps
    scanned_files = {}

    def date_gaps_spy(df, entity, max_gap_days):
        scanned_files[entity] = df.inputFiles()
        return original_date_gaps(df, entity, max_gap_days)

    monkeypatch.setattr(loading, "date_gaps", date_gaps_spy)
    dates = [
        date(1969, 12, 31),
        *days(date(2022, 1, 30), 3),
        date(2022, 2, 3),
        date(2024, 2, 29),
    ]
    duplicate_rows = [snapshot("a", day) for day in dates] * 2 + [
        snapshot("", month(0))
    ] * 2
    invalid_rows = [
        snapshot("a", date(2022, 2, 2), None),
        snapshot("a", None),
        snapshot(None, DAYS[0]),
    ]
    raw_dir = write_tables(
        tmp_path / "raw", portfolio_snapshots=duplicate_rows + invalid_rows
    )
    table.feature_matrix(spark, raw_dir, str(tmp_path))
    gaps_df = spark.read.parquet(
        str(tmp_path / "quarantine" / "portfolio_snapshots_gaps.parquet")
    )
    assert sorted(gaps_df.collect()) == [
        ("a", date(1969, 12, 31), date(2022, 1, 30), 19_023),
        ("a", date(2022, 2, 1), date(2022, 2, 3), 2),
        ("a", date(2022, 2, 3), date(2024, 2, 29), 756),
    ]
    assert scanned_files["user_id"] == []


@pytest.mark.parametrize(
    ("extra", "named"),
    [
        (snapshot("flat", DAYS[3], -1.0), "range:aum"),
        (snapshot("no label", DAYS[5]), "archetype"),
    ],
)
def test_strict_build_writes_nothing_on_invalid_input_or_output(
    spark, tmp_path, extra, named
):
    tables = make_valid_tables()
    tables["portfolio_snapshots"].append(extra)
    raw_dir = write_tables(tmp_path / "raw", **tables)
    with pytest.raises(DataQualityError, match=named):
        table.feature_matrix(spark, raw_dir, str(tmp_path / "features"), strict=True)
    assert not (tmp_path / "features").exists()


@pytest.mark.parametrize(
    ("name", "late_row", "new_rows"),
    [
        (
            "portfolio_snapshots",
            snapshot("wavy", month(3), 500.0),
            [("wavy", month(3))],
        ),
        ("user_states", label("flat", month(1), "churned"), []),
        ("market_data", make_bar("SPY", date(2022, 2, 8), 70.0), []),
    ],
)
def test_late_arriving_rows_update_historical_months(
    spark, tmp_path, name, late_row, new_rows
):
    tables = make_valid_tables()
    tables[name].append(late_row | {"received_at": CUTOFF})
    raw_dir = write_tables(tmp_path / "raw", **tables)
    refreshed_df = table.incremental_feature_refresh(
        spark, raw_dir, str(tmp_path), CUTOFF
    )
    assert_same_rows(
        refreshed_df.drop("is_new"), run_reference_sql("feature_matrix", raw_dir)
    )
    assert (
        refreshed_df.filter("is_new").select("user_id", "month").collect() == new_rows
    )


def test_incremental_refresh_skips_unchanged_users_and_is_idempotent(spark, tmp_path):
    tables = make_valid_tables()
    tables["portfolio_snapshots"].append(
        snapshot("wavy", DAYS[-1], 9.0, received_at=CUTOFF)
    )
    tables["portfolio_snapshots"].append(
        snapshot("joiner", DAYS[-1], received_at=CUTOFF)
    )
    raw_dir = write_tables(tmp_path / "raw", **tables)
    output_dir = str(tmp_path)
    first_run = table.incremental_feature_refresh(
        spark, raw_dir, output_dir, CUTOFF
    ).toArrow()
    recomputed_df = (
        RefreshState(spark, output_dir).months.stored.read().filter("version > 1")
    )
    assert sorted(row[:2] for row in recomputed_df.collect()) == [
        ("joiner", month(2)),
        ("wavy", month(2)),
    ]
    assert {row["user_id"] for row in first_run.to_pylist() if row["is_new"]} == {
        "joiner"
    }
    assert_same_rows(
        table.incremental_feature_refresh(spark, raw_dir, output_dir, CUTOFF), first_run
    )


def test_incremental_refresh_needs_no_raw_history_and_misses_no_arrivals(
    spark, tmp_path
):
    dates = days(month(0), 600)
    late_arrival = arrival_time(month(22))
    sine_values = [100 + 5 * math.sin(n) for n in range(600)]
    initial_rows = make_account_snapshots(
        "daily", dates[:-1], sine_values
    ) + make_account_snapshots("sparse", dates[:-1:4], sine_values)
    bars = [
        make_bar("SPY", day, 200 - x)
        for day, x in zip(dates, sine_values)
        if day.weekday() < 5
    ]
    raw_dir = write_tables(
        tmp_path / "early", portfolio_snapshots=initial_rows, market_data=bars
    )
    table.feature_matrix(spark, raw_dir, str(tmp_path))
    unchanged_df = table.incremental_feature_refresh(
        spark, raw_dir, str(tmp_path), late_arrival
    )
    assert unchanged_df.filter("is_new").isEmpty()

    new_rows = [
        snapshot(user, month(20), 500.0, received_at=late_arrival)
        for user in ("daily", "sparse")
    ]
    raw_dir = write_tables(
        tmp_path / "fresh", portfolio_snapshots=new_rows, market_data=bars
    )
    refreshed_df = table.incremental_feature_refresh(
        spark, raw_dir, str(tmp_path), arrival_time(month(23))
    )
    full_history_dir = write_tables(
        tmp_path / "whole",
        portfolio_snapshots=initial_rows + new_rows,
        market_data=bars,
    )
    assert_same_rows(
        refreshed_df.drop("is_new"),
        run_reference_sql("feature_matrix", full_history_dir),
    )
    assert refreshed_df.filter("is_new").count() == 2


def test_incremental_refresh_pushes_down_received_at_filter(
    spark, tmp_path, monkeypatch, capsys
):
    def explain(state, inputs, increment, since):
        increment["portfolio_snapshots"].explain("formatted")

    monkeypatch.setattr(RefreshState, "apply", explain)
    table.incremental_feature_refresh(
        spark, write_tables(tmp_path), str(tmp_path), CUTOFF
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(received_at", capsys.readouterr().out
    )


def test_revisions_report_features_changed_by_correction(spark, tmp_path):
    tables = make_valid_tables()
    correction = snapshot(
        "flat", date(2022, 2, 9), 50.0, cash_pct=0.38, received_at=CUTOFF
    )
    tables["portfolio_snapshots"].append(correction)
    revisions = feature_revisions(
        spark, write_tables(tmp_path, **tables), CUTOFF
    ).collect()
    assert len(revisions) == 3 * 14 and {row.n_rows for row in revisions} == {2}
    (revised,) = [row for row in revisions if row.n_revised]
    assert revised == (month(1), "cash_drag", 2, 1, pytest.approx(0.01))


@pytest.mark.parametrize("by_month", [True, False])
def test_backfill_overwrites_only_target_month(spark, tmp_path, by_month):
    tables = make_valid_tables()
    output_dir = str(tmp_path)
    raw_dir = write_tables(tmp_path / "old", **tables)
    other_rows = table.feature_matrix(spark, raw_dir, output_dir, by_month=by_month)
    other_rows = other_rows.filter(col("month") != month(1)).toArrow()
    table_path = tmp_path / "feature_matrix.parquet"
    other_mtimes = {
        file: mtime
        for file, mtime in get_file_mtimes(table_path).items()
        if "2022-02" not in str(file)
    }

    tables["portfolio_snapshots"] = tables["portfolio_snapshots"][90:]
    raw_dir = write_tables(tmp_path / "new", **tables)
    backfilled_df = table.backfill_feature_month(
        spark, raw_dir, output_dir, date(2022, 2, 14)
    )
    assert backfilled_df.select("user_id", "month").collect() == [("wavy", month(1))]
    assert (other_mtimes.items() < get_file_mtimes(table_path).items()) is by_month
    features_df = table.read_features(spark, output_dir)
    assert features_df.count() == 5
    assert_same_rows(features_df.filter(col("month") != month(1)), other_rows)


def test_preview_filters_to_one_user(spark, tmp_path):
    preview_df = feature_matrix_preview(
        spark, write_tables(tmp_path, **make_valid_tables()), 2, "wavy"
    )
    assert preview_df.select("user_id", "month").collect() == [
        ("wavy", month(0)),
        ("wavy", month(1)),
    ]


def test_full_refresh_resumes_after_ingestion_and_uses_downloaded_bars(
    spark, awkward_dir, tmp_path
):
    settings = Settings.load(str(tmp_path), {})
    assert refresh.full_refresh(spark, awkward_dir, settings, ["ingest"]).isEmpty()
    ingested_mtimes = get_file_mtimes(Path(settings.data_raw_dir))
    bars_df = spark.read.parquet(f"{settings.data_raw_dir}/market_data.parquet").drop(
        "received_at"
    )
    assert_same_rows(bars_df, run_reference_sql("downloaded_bars", awkward_dir))

    expected = run_reference_sql("feature_matrix", settings.data_raw_dir)
    assert (
        expected.num_rows == run_reference_sql("feature_matrix", awkward_dir).num_rows
    )
    for _ in range(2):
        assert_same_rows(refresh.full_refresh(spark, awkward_dir, settings), expected)
    assert get_file_mtimes(Path(settings.data_raw_dir)) == ingested_mtimes


def test_correction_with_same_file_size_is_ingested(spark, tmp_path):
    landing_file = tmp_path / "portfolio_snapshots.parquet" / "part-0.parquet"
    landing_file.parent.mkdir()
    for spec in INPUT_TABLES[1:]:
        arrow_table = to_arrow_table(spec, make_edge_case_tables()[spec.name])
        pq.write_table(arrow_table, tmp_path / f"{spec.name}.parquet")
    settings = Settings.load(str(tmp_path), {})
    file_sizes = set()
    for aum, stages in ((100.0, ["ingest"]), (250.0, refresh.STAGES)):
        arrow_table = to_arrow_table(SNAPSHOTS, [snapshot("a", DAYS[0], aum)])
        pq.write_table(arrow_table, landing_file, compression="none")
        file_sizes.add(landing_file.stat().st_size)
        features_df = refresh.full_refresh(spark, str(tmp_path), settings, stages)
    assert len(file_sizes) == 1 and features_df.first().avg_aum == 250


def test_feature_stage_fails_after_incomplete_ingestion(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def raise_interrupted(*args):
        raise InterruptedError

    settings = Settings.load(str(tmp_path), {})
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(refresh, "write_table", raise_interrupted)
        refresh.full_refresh(spark, awkward_dir, settings)
    with pytest.raises(RuntimeError, match="did not finish"):
        refresh.full_refresh(spark, awkward_dir, settings, ["features"])

    refresh.full_refresh(spark, awkward_dir, settings, ["ingest"])
    assert Path(settings.data_raw_dir, "market_data.parquet", "_SUCCESS").exists()
