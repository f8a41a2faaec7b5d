"""Tests for the physical plan properties that performance at scale depends on."""

import re

import pytest
from pyspark.sql.functions import col, date_add, explode, lit, sequence

from foliomill.operators import versions
from foliomill.operators.matrix import FEATURE_INPUTS, compute_monthly_features
from foliomill.operators.sampling import select_first_users
from foliomill.plans.features import accounts
from foliomill.plans.inputs import InputTables
from foliomill.plans.lifecycle import archetypes
from foliomill.plans.risk import exposure
from foliomill.sources.changelog import ChangeLog
from foliomill.sources.parquet import write_bucketed
from foliomill.sources.tables import SNAPSHOTS
from tests.compare import assert_same_rows
from tests.rows import make_df, month, snapshot


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    """Return a function that gets a report's plan, with auto-broadcast off to mimic large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "5000")

    def explain(report) -> str:
        report(session, sample_dir).explain()
        return capsys.readouterr().out

    return explain


def all_features(spark, data_dir):
    return InputTables(spark, data_dir).features()


def shuffle_keys(plan: str) -> list[list[str]]:
    """Return the partitioning columns of each hash shuffle, in reverse execution order."""
    shuffles = re.findall(r"Exchange hashpartitioning\((.*?)\)", plan)
    return [re.findall(r"(\w+)#", keys) for keys in shuffles]


@pytest.mark.parametrize(
    "report",
    [
        all_features,
        accounts.behavioral_features,
        accounts.textbook_features,
        accounts.deposit_intervals,
        accounts.deposit_regularity_to_date,
        accounts.drawdown_episodes,
        exposure.risk_features,
        exposure.rolling_sharpe_sortino,
        exposure.rolling_beta,
        exposure.asset_class_betas,
    ],
)
def test_snapshots_are_scanned_once_and_shuffled_by_user_once(plan_of, report):
    plan = plan_of(report)
    assert shuffle_keys(plan) == [["user_id"], ["user_id", "date"]]
    assert plan.count("FileScan") == 1
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


def test_features_from_bucketed_snapshots_need_no_shuffle(spark, sample_dir, plan_of):
    write_bucketed(
        InputTables(spark, sample_dir).daily(), SNAPSHOTS, "bucketed_snapshots", 4
    )

    def compute_bucketed_features(session, data_dir):
        calendar = InputTables(session, data_dir).calendar()
        return compute_monthly_features(session.table("bucketed_snapshots"), calendar)

    assert shuffle_keys(plan_of(compute_bucketed_features)) == []
    assert_same_rows(
        compute_bucketed_features(spark, sample_dir), all_features(spark, sample_dir)
    )


def test_partial_deduplication_runs_before_first_shuffle(plan_of):
    before_shuffle = plan_of(accounts.deposit_intervals).rsplit("Exchange", 1)[1]
    assert re.search(r"WindowGroupLimit.*Partial", before_shuffle)
    shuffled_columns = re.findall(
        r"(\w+)#", re.search(r"Project \[(.*)\]", before_shuffle)[1]
    )
    assert shuffled_columns == ["user_id", "date", "aum", "received_at"]


def test_large_user_selection_is_joined_after_deduplication(
    spark, sample_dir, plan_of, monkeypatch
):
    def load_histories(session, data_dir):
        inputs = InputTables(session, data_dir)
        return inputs.histories(select_first_users(inputs.valid(SNAPSHOTS), 5), "aum")

    filtered_at_scan_df = load_histories(spark, sample_dir)
    monkeypatch.setattr(versions, "is_small", lambda df: False)
    assert shuffle_keys(plan_of(load_histories))[:2] == [
        ["user_id"],
        ["user_id", "date"],
    ]
    assert_same_rows(load_histories(spark, sample_dir), filtered_at_scan_df)


def test_benchmark_filter_is_pushed_down(plan_of):
    assert "EqualTo(ticker,SPY)" in plan_of(exposure.benchmark_series)


def test_label_join_does_not_reshuffle_daily_rows(plan_of):
    assert shuffle_keys(plan_of(archetypes.archetype_profile)) == [
        ["archetype"],
        ["user_id"],
        ["user_id", "date"],
        ["user_id"],
        ["user_id", "month"],
    ]


def test_skewed_account_is_deduplicated_to_one_row_per_day(spark):
    skewed_df = (
        make_df(spark, SNAPSHOTS, [snapshot("house", month(0))])
        .withColumn("n", explode(sequence(lit(0), lit(999_999))))
        .withColumns({"date": date_add("date", col("n") % 4), "aum": col("n") * 1.0})
    )
    balances = [
        row.aum
        for row in versions.get_current_rows(skewed_df, SNAPSHOTS, ["aum"]).collect()
    ]
    assert sorted(balances) == [999_996, 999_997, 999_998, 999_999]


def test_features_from_change_log_need_one_shuffle(plan_of, tmp_path):
    def compute_change_log_features(spark, data_dir):
        inputs = InputTables(spark, data_dir)
        change_log = ChangeLog.of_feed(
            spark, str(tmp_path / "log"), SNAPSHOTS, FEATURE_INPUTS
        )
        change_log.overwrite(inputs.daily())
        return compute_monthly_features(change_log.read(), inputs.calendar())

    assert shuffle_keys(plan_of(compute_change_log_features)) == [["user_id"]]
