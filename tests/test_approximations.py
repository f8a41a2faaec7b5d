"""Tests that sketch estimates stay within their error bounds and distributed ranks are exact."""

from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, sin, when

from foliomill.operators import profiling, ranking
from foliomill.plans.profiles import summaries
from foliomill.sources.tables import SNAPSHOTS
from tests.compare import as_pandas, run_reference_sql


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_quartiles_are_within_rank_error_bound(spark, folder):
    snapshots = as_pandas(run_reference_sql("current_snapshots", folder))
    by_month = dict(
        list(snapshots.groupby(snapshots["date"].map(lambda day: day.replace(day=1))))
    )
    rows = summaries.approx_snapshot_quartiles(spark, folder).collect()
    assert len(rows) == len(by_month) * len(SNAPSHOTS.measures)
    for row in rows:
        values = by_month[row.month][row.measure].to_numpy()
        assert (row.n, row["min"], row["max"]) == (
            len(values),
            values.min(),
            values.max(),
        )
        for name, probability in profiling.QUARTILES.items():
            assert row[name] in values
            assert (values < row[name]).sum() <= (probability + 0.002) * row.n + 1
            assert (values <= row[name]).sum() >= (probability - 0.002) * row.n - 1


def test_approx_trading_users_is_close_to_exact_count(spark, folder):
    snapshots = as_pandas(run_reference_sql("current_snapshots", folder))
    traders_by_date = (
        snapshots[snapshots.num_trades_today > 0]
        .groupby("date")
        .user_id.agg(set)
        .to_dict()
    )
    rows = summaries.approx_trading_users(spark, folder).collect()
    assert sorted(row.date for row in rows) == sorted(set(snapshots["date"]))
    for row in rows:
        assert row.users_today == len(traders_by_date.get(row.date, ()))
        for window_days, estimate in ((30, row.users_30d), (90, row.users_90d)):
            window = [
                traders_by_date.get(row.date - timedelta(lag), ())
                for lag in range(window_days)
            ]
            assert estimate == pytest.approx(len(set().union(*window)), rel=0.03)


def test_distinct_count_sketch_is_accurate_at_high_cardinality(spark):
    snapshots = spark.range(200_000).selectExpr(
        "string(id) AS user_id",
        "date_add(DATE '2022-01-01', int(id % 4) * 29) AS date",
        "1 AS num_trades_today",
    )
    rows = profiling.approx_trading_users(snapshots).orderBy("date").collect()
    assert [row.users_30d for row in rows] == pytest.approx(
        [5e4, 1e5, 1e5, 1e5], rel=0.03
    )
    assert [row.users_90d for row in rows] == pytest.approx(
        [5e4, 1e5, 1.5e5, 2e5], rel=0.03
    )


@pytest.fixture
def session(spark):
    """Return a session with AQE coalescing disabled, so even small tables use all shuffle partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def test_running_totals_accumulate_across_partitions(session):
    df = session.range(1_000).selectExpr("id % 2 AS parity", "id", "3 AS weight")
    totals = ranking.with_running_total(df, ["parity"], "id", "weight").collect()
    assert sorted((row.id, row.below, row.total) for row in totals) == [
        (n, n // 2 * 3, 1_500) for n in range(1_000)
    ]


def test_quantiles_are_exact_when_group_spans_multiple_partitions(session):
    # A third of the rows share one value.
    value_col = when(col("id") % 3 == 0, 0.25).when(col("id") % 11 > 0, sin("id"))
    df = session.range(20_001).select(
        (col("id") < 8).alias("few"), value_col.alias("value")
    )
    probabilities = {"lowest": 0.0, "p10": 0.1, "p50": 0.5, "p99": 0.99, "highest": 1.0}
    rows = as_pandas(df).dropna()
    for group_key, *quantiles in ranking.exact_quantiles(
        df, "few", probabilities
    ).collect():
        expected = np.quantile(
            rows[rows.few == group_key].value, list(probabilities.values())
        )
        assert quantiles == pytest.approx(expected, rel=1e-12)
