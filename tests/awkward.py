"""A small accounts dataset that covers edge cases in every input table.

All rows are synthetic, and the invalid values are intentional.
"""

import math
from datetime import date, timedelta
from itertools import accumulate, cycle
from random import Random

from foliomill.domain import ARCHETYPES, PRICE_FIELDS
from tests.rows import (
    SHEET_TICKERS,
    make_account_snapshots,
    arrival_time,
    make_bar,
    days,
    download,
    label,
    month,
    make_label_history,
    snapshot,
    make_import_row,
    weekdays,
)

START = date(2022, 1, 1)
TRADING_DAYS = [day for day in weekdays(START, 520) if day.day != 17]
EDGE_CASE_USER_IDS = (
    "u10",
    "U10",
    " u10",
    "u10 ",
    "ｕ10",
    "ü" * 300 + "5",
    "",
    "\U0001f600",
)


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = Random(seed)
    closes = _random_walk(rng, len(TRADING_DAYS), 400.0, 0.01)
    tables = {
        "portfolio_snapshots": _make_snapshots(rng, closes),
        "user_states": _make_labels(rng),
        "market_data": _make_bars(rng, closes),
        "ticker_universe": [
            {"ticker": ticker, "asset_class": asset_class}
            for ticker, asset_class in zip(
                ("SPY", "FLAT", "ZZ-B", "BLANK", "LATE", "NEVER"),
                cycle(("large_cap", "fixed_income", "sector")),
            )
        ],
        "price_downloads": _make_downloads(closes),
        "price_sheets": _make_sheets(rng),
        "snapshot_imports": _make_imports(),
        "interventions": _make_interventions(rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _random_walk(
    rng: Random, count: int, start: float, volatility: float
) -> list[float]:
    steps = (rng.gauss(0, volatility) for _ in range(count))
    return [round(start * math.exp(total), 2) for total in accumulate(steps)]


def _make_trader_snapshots(rng: Random, user_id: str, dates: list[date]) -> list[dict]:
    trade_probability = rng.choice((0.02, 0.3))
    return [
        snapshot(
            user_id,
            day,
            aum,
            num_positions=rng.randint(1, 9),
            top_holding_pct=round(rng.random(), 4),
            cash_pct=round(rng.random(), 4),
            realized_pnl=round(rng.gauss(0, 5), 2),
            num_trades_today=(
                rng.randint(1, 4) if rng.random() < trade_probability else 0
            ),
            margin_used=rng.choice((0.0, 0.0, 25.0)),
            received_at=arrival_time(day, rng.choice((1, 1, 1, 1, 1.9, 80))),
        )
        for day, aum in zip(
            dates, _random_walk(rng, len(dates), 10 ** rng.uniform(2, 5), 0.02)
        )
    ]


def _make_snapshots(rng: Random, closes: list[float]) -> list[dict]:
    rows = []
    for i, user_id in enumerate(EDGE_CASE_USER_IDS):
        dates = days(START + timedelta(45 * i), 400)
        rows += _make_trader_snapshots(
            rng, user_id, [day for day in dates if rng.random() > 0.03]
        )
    for i in range(12):
        rows += _make_trader_snapshots(rng, f"short{i}", days(month(i % 3), 130))
    rows += _make_trader_snapshots(rng, "weekly", days(date(2022, 1, 5), 104, step=7))
    rows += _make_trader_snapshots(
        rng, "sabbatical", days(START, 100) + days(date(2023, 5, 20), 42)
    )
    rows += _make_trader_snapshots(rng, "sabbatical", days(date(2023, 11, 25), 20))
    rows += _make_trader_snapshots(
        rng, "outside", days(date(1969, 12, 25), 12) + days(date(2023, 12, 28), 9)
    )

    aum_series = _random_walk(rng, 150, 500.0, 0.02)
    rows += make_account_snapshots("constant", days(START, 730), cycle([250.0]))
    rows += make_account_snapshots(
        "emptied", days(START, 500), [*aum_series, *[0.0] * 200, *aum_series]
    )
    rows += make_account_snapshots(
        "flicker", days(START, 400), (rng.choice((0.0, 5.0)) for _ in range(400))
    )
    rows += make_account_snapshots(
        "spike", days(START, 400), [*aum_series[:60], 0.01, 0.01, *[9e5] * 338]
    )
    rows += make_account_snapshots("mirror", TRADING_DAYS, closes)
    rows += make_account_snapshots(
        "weekend", days(date(2022, 7, 30), 5), [100.0, 102.0, 102.0, 90.0, 102.0]
    )
    rows += make_account_snapshots("nothing", days(START, 40), cycle([0.0, -0.0]))
    rows += [snapshot("one day", date(2023, 6, 30), num_trades_today=2**40)]

    for day in days(date(2023, 11, 1), 45):
        for version in range(60):
            received_at = arrival_time(day, version // 2 / 20)
            overrides = {"cash_pct": round(rng.random(), 2), "received_at": received_at}
            rows.append(snapshot("house", day, rng.choice((1e6, 1.03e6)), **overrides))

    invalid_overrides = [
        {"aum": -1.0},
        {"aum": math.nan},
        {"aum": math.inf, "cash_pct": 1.5},
        {"num_positions": 0},
        {"num_positions": None},
        {"top_holding_pct": -math.inf},
        {"realized_pnl": None, "unrealized_pnl": math.nan},
        {"num_trades_today": -1},
        {"margin_used": -0.01},
        {"user_id": None},
        {"date": None},
    ]
    trader_rows = [row for row in rows if row["user_id"] in EDGE_CASE_USER_IDS]
    for row, invalid_fields in zip(
        rng.sample(trader_rows, 66), cycle(invalid_overrides)
    ):
        rows.append(
            row | {"received_at": arrival_time(row["date"], 95)} | invalid_fields
        )
    for row in rng.sample(trader_rows, 80):
        correction = {
            "aum": round(row["aum"] * 1.05, 2),
            "num_trades_today": rng.randint(0, 1),
        }
        rows.append(row | correction | {"received_at": arrival_time(row["date"], 400)})
    return [*rows, *rng.sample(rows, 100), snapshot("!only invalid", START, None)]


def _make_labels(rng: Random) -> list[dict]:
    rows = []
    for i, user_id in enumerate((*EDGE_CASE_USER_IDS, "constant", "weekly", "emptied")):
        states = [rng.choice((*ARCHETYPES, "casual", "active", None)) for _ in range(6)]
        rows += make_label_history(
            user_id, *[state for state in states for _ in range(3)], start=i % 7
        )
    for i in range(12):
        history = [ARCHETYPES[i % 3]] * (1 + i % 4)
        final_state = "churned" if i % 5 else None
        rows += make_label_history(f"short{i}", *history, final_state, start=i % 3)
    rows += make_label_history(
        "no snapshots", "active", None, None, "churned", "casual", start=20
    )
    rows += make_label_history("one day", "casual", start=17)
    for row in rng.sample(rows, 30):
        correction = {
            "month": row["month"].replace(day=19),
            "archetype": rng.choice(ARCHETYPES),
        }
        delay = timedelta(rng.choice((0, 300)))
        rows.append(row | correction | {"received_at": row["received_at"] + delay})
    return [
        *rows,
        *rng.sample(rows, 10),
        label("u10", month(3), "Active", received_at=arrival_time(month(20))),
        label("u10", month(4), "active", initial_archetype="casual "),
        label("spike", month(0), "active", initial_archetype="high_value"),
        label("mirror", month(0), None),
        label(None, month(0), "casual"),
        label("u10", None, "casual"),
    ]


def _make_bars(rng: Random, closes: list[float]) -> list[dict]:
    days_with_gap = TRADING_DAYS[:100] + TRADING_DAYS[140:300]
    sample_day = TRADING_DAYS[50]
    late_arrival = arrival_time(date(2023, 12, 20))
    return [
        *(make_bar("SPY", day, close) for day, close in zip(TRADING_DAYS, closes)),
        *(
            make_bar("ZZ-B", day, close)
            for day, close in zip(days_with_gap, _random_walk(rng, 260, 20.0, 0.03))
        ),
        *(make_bar("FLAT", day, 10.0, volume=None) for day in TRADING_DAYS[:120]),
        make_bar("FLAT", sample_day, 10.0, volume=math.nan),
        make_bar("FLAT", TRADING_DAYS[51], 10.0, volume=0.0),
        make_bar(
            "FLAT", TRADING_DAYS[52], 10.0, volume=-math.inf, received_at=late_arrival
        ),
        make_bar("SPY", sample_day, 444.0, received_at=late_arrival),
        make_bar("SPY", date(2022, 2, 17), 410.0, received_at=late_arrival),
        make_bar("SPY", TRADING_DAYS[60], 1.0, high=0.5, received_at=late_arrival),
        make_bar("SPY", TRADING_DAYS[61], math.nan, received_at=late_arrival),
        make_bar("SPY", TRADING_DAYS[62], 0.0, volume=-1.0, received_at=late_arrival),
        make_bar("spy", sample_day, 1.0),
        make_bar("SPY ", sample_day, 2.0),
        make_bar(None, sample_day, 3.0),
        make_bar("SPY", None, 4.0),
    ]


def _make_downloads(closes: list[float]) -> list[dict]:
    adjusted_cells = [
        (str(day), close * 0.9 + 1) for day, close in zip(TRADING_DAYS[5:], closes)
    ]
    edge_case_cells = [
        ("2022-03-01 00:00:00-05:00", 5.0),
        ("2022-03-01", 7.0),
        ("2022-03-02x", -1.0),
        ("2022-03-03", math.nan),
        ("2022-03-04", math.inf),
        ("2022-03-07", None),
        ("2022-03-8 ", 1.0),
        ("2022-02-30", 1.0),
        ("2022", 1.0),
        ("2021-12-31", 1.0),
        ("2024-01-01", 1.0),
        (None, 1.0),
    ]
    return [
        *(download("SPY", field.title(), 0, adjusted_cells) for field in PRICE_FIELDS),
        download("SPY", "Close", 1, [("2022-01-03", 1.0)]),
        download("ZZ-B", "CLOSE", 2, edge_case_cells),
        download("ZZ-B", "open", 2, [("2022-03-09", 1.0)]),
        download("ZZ-B", " close", 2, [("2022-03-10", 1.0)]),
        download("ZZ-B", "close", -1, [("2022-03-11", 1.0)]),
        download("BLANK", None, 0, []),
        download("BLANK", "Close", 0, []) | {"cells": None},
        download("BLANK", "Close", 1, adjusted_cells),
        download("LATE", "Close", 3, adjusted_cells),
        download("UNASKED", "Close", 0, adjusted_cells),
        download(None, "Close", 0, adjusted_cells),
    ]


def _make_sheets(rng: Random) -> list[dict]:
    def make_cell(field: str) -> float | None:
        valid_value = rng.choice((9.0, 9.5)) + (field == "high")
        return rng.choice((*[valid_value] * 20, None, math.nan, math.inf, 0.0))

    columns = [(field, ticker) for field in PRICE_FIELDS for ticker in SHEET_TICKERS]
    rows = [
        {
            "download_id": refresh // 2,
            "price": day,
            **{f"{f}_{t}": make_cell(f) for f, t in columns},
        }
        for refresh in range(6)
        for day in (*TRADING_DAYS[97:103], date(2031, 1, 1), None)
    ]
    return rows + rows[:3]


def _make_imports() -> list[dict]:
    row_overrides = [
        {"user_id": "constant", "aum": " 1.5e3 "},
        {"user_id": "constant", "aum": "+.5", "num_positions": "3.00"},
        {"user_id": "constant", "aum": "-7"},
        {"user_id": "constant", "date": "2022-01-06T10:00\nand more", "aum": "7."},
        {"user_id": "new", "date": "2030-02-28 23:59"},
        {"user_id": None},
        {"date": "2023-02-29", "aum": "1,200", "cash_pct": "12%"},
        {"date": "2022-1-5", "aum": "NaN", "margin_used": "1e999"},
        {"date": "2022-01-05\n", "aum": "5\n", "num_positions": "\t5"},
        {"num_positions": "9223372036854775808", "num_trades_today": "３", "aum": "1d"},
        {"num_positions": "3.", "num_trades_today": "1e2", "aum": ".", "cash_pct": ""},
        {"aum": None, "realized_pnl": "9" * 5000 + "x"},
    ]
    return [
        make_import_row(i, **overrides) for i, overrides in enumerate(row_overrides)
    ]


def _make_interventions(rng: Random) -> list[dict]:
    rows = [
        {
            "intervention_id": intervention_id,
            "user_id": rng.choice(
                (*EDGE_CASE_USER_IDS, "constant", "constant", "unknown", None)
            ),
            "intervention_type": rng.choice(
                (*["control", "../call"] * 12, "Control", None)
            ),
            "assigned_at": arrival_time(
                month(rng.randint(1, 20)), rng.choice((-0.2, 0, 9))
            ),
            "outcome": rng.choice((*[round(rng.gauss(1, 2), 2)] * 9, None, math.nan)),
        }
        for intervention_id in range(400)
    ]
    return [*rows, *rows[:20], rows[0] | {"intervention_id": -1, "assigned_at": None}]
