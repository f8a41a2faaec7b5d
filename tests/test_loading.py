"""Tests for loading, validating and quarantining raw tables. The corrupted rows are synthetic."""

import math
from datetime import date

import pandas as pd
import pytest
from pyspark.sql.functions import create_map, lit

from foliomill.operators import gaps
from foliomill.operators.validation import check_feature_matrix, validate
from foliomill.operators.versions import get_current_rows
from foliomill.plans.ingestion import loading
from foliomill.plans.quality import checks
from foliomill.sources.parquet import coerce_schema, read_table, write_table
from foliomill.sources.rules import DataQualityError, MissingColumnError
from foliomill.sources.scratch import create_small_df
from foliomill.sources.tables import (
    FEATURE_MATRIX,
    MARKET,
    RAW_TABLES,
    SNAPSHOTS,
    STATES,
)
from tests.compare import assert_same_rows
from tests.rows import arrival_time, make_bar, days, make_df, label, snapshot

FRIDAY = date(2022, 1, 7)
MONDAY = date(2022, 1, 10)


@pytest.mark.parametrize(
    ("spec", "rows", "rule"),
    [
        (SNAPSHOTS, [snapshot("a", FRIDAY, -1.0)], "range:aum"),
        (SNAPSHOTS, [snapshot("a", FRIDAY, -math.inf)], "missing:aum"),
        (
            SNAPSHOTS,
            [snapshot("a", FRIDAY, top_holding_pct=1.5)],
            "range:top_holding_pct",
        ),
        (SNAPSHOTS, [snapshot("a", FRIDAY), snapshot("a", MONDAY)], "date_gap"),
        (STATES, [label("a", FRIDAY, "tycoon")], "allowed:archetype"),
        (MARKET, [make_bar("SPY", FRIDAY, 10.0, high=9.0)], "high_low"),
    ],
)
def test_validation_reports_violated_rule(spark, spec, rows, rule):
    with pytest.raises(DataQualityError) as exc_info:
        validate(make_df(spark, spec, rows), spec)
    assert exc_info.value.violations == {rule: 1}


@pytest.mark.parametrize(
    ("spec", "rows"),
    [
        (SNAPSHOTS, [snapshot("a", day, 0.0) for day in days(FRIDAY, 200) * 2]),
        (
            MARKET,
            [
                make_bar("SPY", FRIDAY, 9.0, volume=None),
                make_bar("SPY", MONDAY, 9.0, close=99.0),
            ],
        ),
    ],
)
def test_valid_tables_pass_validation(spark, spec, rows):
    assert validate(make_df(spark, spec, rows), spec).count() == len(rows)


def test_deduplication_keeps_latest_valid_version_and_breaks_ties_by_greatest_values(
    spark,
):
    versions = [
        snapshot("a", FRIDAY, 900.0, received_at=arrival_time(FRIDAY, 1)),
        snapshot("a", FRIDAY, 5.0, cash_pct=0.9, received_at=arrival_time(FRIDAY, 2)),
        snapshot("a", FRIDAY, 6.0, cash_pct=0.2, received_at=arrival_time(FRIDAY, 2)),
        snapshot("a", FRIDAY, 6.0, cash_pct=0.3, received_at=arrival_time(FRIDAY, 2)),
        snapshot(
            "a", FRIDAY, 7.0, margin_used=-1.0, received_at=arrival_time(FRIDAY, 3)
        ),
    ]
    raw_df = make_df(spark, SNAPSHOTS, versions)
    assert get_current_rows(raw_df, SNAPSHOTS).select("aum", "cash_pct").collect() == [
        (6.0, 0.3)
    ]
    assert get_current_rows(raw_df, SNAPSHOTS, ["cash_pct"]).collect() == [
        ("a", FRIDAY, 0.3)
    ]


def test_missing_column_raises(spark, tmp_path):
    write_table(
        make_df(spark, STATES, []).drop("archetype"), str(tmp_path), STATES.name
    )
    with pytest.raises(MissingColumnError, match="archetype"):
        loading.load_user_states(spark, str(tmp_path))
    with pytest.raises(MissingColumnError, match="drs"):
        check_feature_matrix(make_df(spark, FEATURE_MATRIX, []).drop("drs"))


def test_extra_columns_pass_through(spark, tmp_path):
    raw_df = make_df(spark, SNAPSHOTS, [snapshot("a", FRIDAY)] * 2)
    tagged_df = raw_df.withColumn("feed.tags", create_map(lit("desk"), lit("north")))
    write_table(tagged_df, str(tmp_path), SNAPSHOTS.name)
    (row,) = loading.load_portfolio_snapshots(spark, str(tmp_path)).collect()
    assert row["feed.tags"] == {"desk": "north"}


def test_coerce_schema_casts_types_and_nulls_uncastable_values(spark):
    mistyped_df = make_df(spark, MARKET, [make_bar("SPY", FRIDAY, 9.0)]).withColumns(
        {"date": lit("2022-01-07"), "open": lit(3), "close": lit("n/a")}
    )
    coerced_df = coerce_schema(mistyped_df, MARKET)
    assert coerced_df.select("date", "open", "close").collect() == [(FRIDAY, 3.0, None)]
    with pytest.raises(DataQualityError, match="missing:close"):
        validate(coerced_df, MARKET)


def test_imports_exports_with_nanosecond_dates_and_no_received_at(spark, tmp_path):
    rows = [
        snapshot("a", FRIDAY),
        label("a", FRIDAY, "active"),
        make_bar("SPY", FRIDAY, 9.0),
    ]
    for spec, row in zip(RAW_TABLES, rows):
        export_pdf = pd.DataFrame([row]).drop(columns="received_at")
        export_pdf.astype({spec.period: "datetime64[ns]"}).to_parquet(
            tmp_path / f"{spec.name}.parquet"
        )
    loading.import_raw_exports(spark, str(tmp_path), str(tmp_path / "raw"))
    for spec in RAW_TABLES:
        imported_df = read_table(spark, str(tmp_path / "raw"), spec)
        assert validate(imported_df, spec).first()[spec.period] == FRIDAY


def test_loading_writes_quarantined_rows_and_gap_report(spark, awkward_dir, tmp_path):
    loading.load_market_data(spark, awkward_dir, str(tmp_path))
    quarantined_df = spark.read.parquet(str(tmp_path / "market_data.parquet"))
    assert quarantined_df.columns == [*MARKET.columns, "broken_rules"]
    assert {"high_low", "missing:ticker"} < {
        row.broken_rules for row in quarantined_df.collect()
    }
    gaps_df = spark.read.parquet(str(tmp_path / "market_data_gaps.parquet"))
    assert [row.ticker for row in gaps_df.collect()] == ["ZZ-B"]


@pytest.mark.parametrize(
    ("job", "named"),
    [
        (loading.load_portfolio_snapshots, "date_gap"),
        (loading.load_user_states, "allowed:archetype"),
        (loading.load_market_data, "high_low"),
        (checks.validate_raw_tables, "market_data high_low.*user_states missing:month"),
        (checks.feature_matrix_checks, "avg_aum.*max_drawdown"),
    ],
)
def test_strict_mode_raises(spark, awkward_dir, job, named):
    with pytest.raises(DataQualityError, match=named):
        job(spark, awkward_dir, strict=True)


def test_union_of_valid_and_quarantined_rows_equals_input(spark, awkward_dir, tmp_path):
    checks.quarantine_invalid_rows(spark, awkward_dir, str(tmp_path))
    for spec in RAW_TABLES:
        raw_df, valid_df, quarantined_df = (
            spark.read.parquet(f"{base_dir}/{spec.name}.parquet")
            for base_dir in (awkward_dir, tmp_path / "valid", tmp_path / "quarantine")
        )
        union_df = valid_df.unionByName(quarantined_df.drop("broken_rules"))
        assert union_df.count() == raw_df.count()
        assert union_df.exceptAll(raw_df).isEmpty()


def test_save_raw_tables_is_idempotent(spark, awkward_dir, tmp_path):
    output_dir = str(tmp_path / "not" / "there" / "yet")
    first_run = loading.save_raw_tables(spark, awkward_dir, output_dir).toArrow()
    assert_same_rows(loading.save_raw_tables(spark, awkward_dir, output_dir), first_run)


def test_date_gaps_detects_single_missing_day_at_any_position(spark):
    dates = days(date(1969, 10, 20), 140)
    missing_days = dates[1:-1]
    rows = [
        (str(missing_day), day)
        for missing_day in missing_days
        for day in dates
        if day != missing_day
    ]
    gaps_df = gaps.date_gaps(
        create_small_df(spark, rows, "id string, date date"), "id", 1
    )
    assert sorted(gaps_df.collect()) == [
        (str(missing_day), prev_day, next_day, 2)
        for prev_day, missing_day, next_day in zip(dates, missing_days, dates[2:])
    ]
