"""Check features against hand-computed values to catch errors shared with the reference SQL."""

import math
from datetime import date
from itertools import accumulate, cycle, islice
from operator import mul
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col
from pytest import approx

from foliomill.domain import ROLLING_FEATURES, RiskConfig
from foliomill.functions.bounds import clip_upper, clip, clip_lower
from foliomill.functions.finance import daily_hhi
from foliomill.operators import behavior, matrix, portfolio, risk, signals
from foliomill.operators.rolling import last_non_null_value, with_rolling_moments
from foliomill.plans.inputs import InputTables
from foliomill.sources.scratch import create_small_df
from tests.compare import assert_same_rows
from tests.rows import (
    make_account_snapshots,
    make_bar,
    days,
    label,
    month,
    snapshot,
    weekdays,
    write_tables,
)

MARKET_DAYS = weekdays(date(2022, 1, 3), 130)
CLOSES = [400 + 7 * math.sin(n) for n in range(len(MARKET_DAYS))]
TRADING_DAYS = MARKET_DAYS[1:]


def balances(returns) -> list[float]:
    return list(
        accumulate((1 + daily_return for daily_return in returns), mul, initial=100.0)
    )


def make_trading_snapshots(
    user_id: str, start_date: date, aum: list[float], trade_counts: list[int]
) -> list[dict]:
    rows = make_account_snapshots(user_id, days(start_date, len(aum)), aum)
    return [row | {"num_trades_today": count} for row, count in zip(rows, trade_counts)]


@pytest.fixture(scope="module")
def features(spark, tmp_path_factory):
    """Return feature rows for hand-built test accounts, keyed by user ID and month number."""
    base_rows = make_trading_snapshots(
        "base", date(2022, 1, 7), [100.0, 80.0, 120.0, 110.0], [1, 2, 0, 1]
    )
    alternating_aum = balances(islice(cycle([0.02, -0.01]), 30))
    reactive_aum = balances([0.01, -0.01, 0.03, -0.03, 0])
    snapshots = [
        *(
            row | {"cash_pct": cash}
            for row, cash in zip(base_rows, [0.1, 0.2, 0.3, 0.4])
        ),
        snapshot("spread", date(2022, 1, 5), num_positions=200, top_holding_pct=0.005),
        *make_account_snapshots("from nothing", days(date(2022, 1, 5), 2), [0.0, 50.0]),
        *make_trading_snapshots(
            "reactive", date(2022, 1, 31), reactive_aum[:5], [0, 0, 4, 2, 6]
        ),
        snapshot("reactive", date(2022, 3, 1), reactive_aum[5]),
        *make_account_snapshots(
            "three deposits", days(date(2022, 1, 28), 8), [1, 2, 2, 3, 3, 3, 3, 4]
        ),
        *make_account_snapshots(
            "two deposits", days(date(2022, 1, 5), 4), [1, 2, 2, 3]
        ),
        *make_trading_snapshots(
            "refunded", date(2022, 1, 5), [90, 100, 50, 0, 0, 5], [1, 2, 3, 1, 2, 3]
        ),
        *make_account_snapshots("thirty returns", TRADING_DAYS, alternating_aum),
        *make_account_snapshots("one short", TRADING_DAYS, alternating_aum[:-1]),
        *make_account_snapshots("dormant", TRADING_DAYS, [50.0] * 31),
        *make_account_snapshots("mirror", MARKET_DAYS, CLOSES),
        *make_account_snapshots("weekend", days(date(2022, 1, 29), 2), [100.0, 50.0]),
    ]
    data_dir = write_tables(
        tmp_path_factory.mktemp("by_hand"),
        portfolio_snapshots=snapshots[::-1],
        market_data=[
            make_bar("SPY", day, close) for day, close in zip(MARKET_DAYS, CLOSES)
        ],
        user_states=[
            label("base", date(2022, 1, 20), "active"),
            label("base", month(1), "active"),
        ],
    )
    return {
        (row.user_id, row.month.month): row
        for row in InputTables(spark, data_dir).matrix().collect()
    }


@pytest.mark.parametrize(
    ("user_id", "month_number", "feature", "expected"),
    [
        ("base", 1, "hhi", 0.28),
        ("base", 1, "enp", 1 / 0.28),
        ("base", 1, "turnover_rate", 4 / 102.5),
        ("base", 1, "cash_drag", 0.25),
        ("base", 1, "aum_growth_mom", 0.1),
        ("base", 1, "avg_aum", 102.5),
        ("base", 1, "trade_frequency", 1),
        ("base", 1, "weekend_trade_ratio", 0.5),
        ("base", 1, "max_drawdown", 1 / 3),
        ("spread", 1, "hhi", 0.005),
        ("spread", 1, "enp", 100),
        ("spread", 1, "drs", None),
        ("from nothing", 1, "aum_growth_mom", 10),
        ("reactive", 2, "drs", 0.75),
        ("two deposits", 1, "drs", 0),
        ("refunded", 1, "drs", None),
        ("three deposits", 1, "deposit_regularity", 1),
        ("three deposits", 2, "deposit_regularity", 1),
        ("two deposits", 1, "deposit_regularity", None),
        ("thirty returns", 1, "sharpe_ratio", None),
        ("thirty returns", 2, "sharpe_ratio", 5.016758),
        ("thirty returns", 2, "sortino_ratio", 15.050273),
        ("one short", 2, "sharpe_ratio", None),
        ("one short", 2, "sortino_ratio", None),
        ("dormant", 2, "sharpe_ratio", -28_347_335.48),
        ("dormant", 2, "sortino_ratio", -28_347_335.48),
        ("dormant", 2, "portfolio_beta", 0),
        ("mirror", 5, "portfolio_beta", 59 / 60),
        ("weekend", 1, "avg_aum", 75),
        ("weekend", 1, "max_drawdown", None),
    ],
)
def test_feature_value(features, user_id, month_number, feature, expected):
    assert features[user_id, month_number][feature] == approx(expected)


def test_labels_are_left_joined_on_calendar_month(features):
    assert features["base", 1].archetype == "active"
    assert features["spread", 1].archetype is None
    assert ("base", 2) not in features


def test_clipping_returns_null_for_null_and_nan(spark):
    df = create_small_df(
        spark, [(None,), (math.nan,), (-math.inf,), (0.5,), (7.0,)], "x double"
    )
    x = col("x")
    assert df.select(clip(x, 0, 1), clip_lower(x, 1), clip_upper(x, 0)).collect() == [
        (None, None, None),
        (None, None, None),
        (0.0, 1.0, -math.inf),
        (0.5, 1.0, 0.0),
        (1.0, 7.0, 0.0),
    ]


def test_daily_hhi(spark):
    holdings_df = create_small_df(
        spark, [(1, 0.3), (2, 0.5), (4, 0.4)], "n bigint, top double"
    )
    values = [
        row[0] for row in holdings_df.select(daily_hhi(col("n"), col("top"))).collect()
    ]
    assert values == approx([1, 0.5, 0.28])


def test_two_percent_gain_and_increase_from_zero_are_flagged_as_deposits(spark):
    rows = [
        ("a", day, aum)
        for day, aum in zip(MARKET_DAYS, [100.0, 102.0, 103.0, 0.0, 0.0, 5.0])
    ]
    daily_df = create_small_df(spark, rows, "user_id string, date date, aum double")
    result = signals.with_daily_returns(daily_df).orderBy("date").collect()
    assert [row.is_deposit for row in result] == [
        False,
        True,
        False,
        False,
        False,
        True,
    ]
    assert [row.daily_return for row in result[3:]] == [-1, None, None]


@pytest.mark.parametrize("size", [1, 7, 90])
def test_rolling_moments_match_numpy_for_each_window(spark, size):
    rng = Random(size)
    values = [None if rng.random() < 0.3 else rng.gauss(0, 1e-3) for _ in range(200)]
    values[20] = 1e9
    rows = [("a", day, value) for day, value in zip(days(month(0), 200), values)]
    series_df = create_small_df(spark, rows, "id string, date date, x double")
    moments_df = with_rolling_moments(series_df, "id", size, ["x"]).orderBy("date")
    for end, row in enumerate(moments_df.collect()):
        window = [x for x in values[max(0, end + 1 - size) : end + 1] if x is not None]
        assert row.x_n == len(window)
        assert row.x_mean == (approx(np.mean(window), rel=1e-10) if window else None)
        assert row.x_sd == (
            approx(np.std(window, ddof=1), rel=1e-10) if len(window) > 1 else None
        )


@pytest.mark.parametrize(
    "terms",
    [
        RiskConfig(),
        RiskConfig(
            ratio_window=5, ratio_min_returns=4, beta_window=9, beta_min_returns=7
        ),
    ],
)
def test_month_end_risk_is_last_non_null_daily_value(spark, awkward_dir, terms):
    inputs = InputTables(spark, awkward_dir, terms)
    daily_df = inputs.daily("aum")
    calendar = inputs.calendar()
    returns_df = risk.trading_day_returns(daily_df, calendar, terms)
    daily_risk_df = risk.rolling_sharpe_sortino(returns_df, terms).join(
        risk.rolling_beta(returns_df, terms), ["user_id", "date"]
    )
    expected_df = signals.by_month(daily_risk_df).agg(
        *[last_non_null_value(col(name)).alias(name) for name in ROLLING_FEATURES]
    )
    assert_same_rows(
        risk.compute_risk_features(daily_df, calendar, terms).select(
            *expected_df.columns
        ),
        expected_df,
    )


def test_pooled_monthly_variance_is_numerically_stable_after_outlier(spark, tmp_path):
    rng = Random(0)
    aum = balances([1e9, *(rng.gauss(-0.01, 1e-9) for _ in TRADING_DAYS[2:])])
    bars = [make_bar("SPY", day, close) for day, close in zip(MARKET_DAYS, CLOSES)]
    snapshots = make_account_snapshots("steady", TRADING_DAYS, aum)
    inputs = InputTables(
        spark, write_tables(tmp_path, portfolio_snapshots=snapshots, market_data=bars)
    )
    last_row = (
        risk.compute_risk_features(inputs.daily("aum"), inputs.calendar())
        .orderBy("month")
        .tail(1)[0]
    )
    window_returns = (np.divide(aum[1:], aum[:-1]) - 1)[-90:]
    daily_sharpe = (
        window_returns.mean() - inputs.terms.daily_risk_free_rate
    ) / window_returns.std(ddof=1)
    assert [last_row.sharpe_ratio, last_row.sortino_ratio] == approx(
        [daily_sharpe * math.sqrt(252)] * 2, rel=1e-8
    )


def test_single_pass_matches_joined_feature_groups(spark, awkward_dir):
    inputs = InputTables(spark, awkward_dir)
    daily_df = inputs.daily(*matrix.FEATURE_INPUTS)
    calendar = inputs.calendar()
    joined_df = matrix.join_feature_groups(
        portfolio.portfolio_features(daily_df),
        behavior.behavioral_features(daily_df),
        risk.compute_risk_features(daily_df, calendar),
    )
    single_pass_df = matrix.compute_monthly_features(daily_df.repartition(5), calendar)
    assert_same_rows(single_pass_df, joined_df.select(*single_pass_df.columns))
