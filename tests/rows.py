"""Builders for small input tables. All accounts, tickers and values in the tests are synthetic."""

from collections.abc import Iterable
from datetime import UTC, date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from foliomill.domain import PRICE_FIELDS
from foliomill.sources import tables
from foliomill.sources.tables import TableSpec

ARROW_TYPES = {
    "string": pa.string(),
    "date": pa.date32(),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", tz="UTC"),
    "array<struct<date:string,value:double>>": pa.list_(
        pa.struct([("date", pa.string()), ("value", pa.float64())])
    ),
}

SHEET_TICKERS = ("spy", "zz-b")
SHEETS = TableSpec(
    name="price_sheets",
    columns={
        "download_id": "bigint",
        "price": "date",
        **{
            f"{field}_{ticker}": "double"
            for field in PRICE_FIELDS
            for ticker in SHEET_TICKERS
        },
    },
)
INPUT_TABLES = (
    *tables.RAW_TABLES,
    tables.TICKER_UNIVERSE,
    tables.PRICE_DOWNLOADS,
    SHEETS,
    tables.SNAPSHOT_IMPORTS,
    tables.INTERVENTIONS,
)


def days(start_date: date, count: int, step: int = 1) -> list[date]:
    return [start_date + timedelta(step * n) for n in range(count)]


def weekdays(start_date: date, count: int) -> list[date]:
    return [day for day in days(start_date, 2 * count + 7) if day.weekday() < 5][:count]


def month(offset: int) -> date:
    """Return the first day of the month ``offset`` months after January 2022."""
    return date(2022 + offset // 12, offset % 12 + 1, 1)


def arrival_time(day: date | None, delay_days: float = 1) -> datetime:
    return datetime.combine(day or date(2022, 6, 1), time(2), UTC) + timedelta(
        delay_days
    )


def snapshot(
    user_id: str | None, day: date | None, aum: float | None = 100.0, **values
) -> dict:
    return {
        "user_id": user_id,
        "date": day,
        "aum": aum,
        "num_positions": 4,
        "top_holding_pct": 0.4,
        "cash_pct": 0.1,
        "realized_pnl": 0.0,
        "unrealized_pnl": 0.0,
        "num_trades_today": 0,
        "margin_used": 0.0,
        "received_at": arrival_time(day),
    } | values


def make_account_snapshots(
    user_id: str, dates: Iterable[date], balances: Iterable[float]
) -> list[dict]:
    return [snapshot(user_id, day, aum) for day, aum in zip(dates, balances)]


def label(
    user_id: str | None, day: date | None, archetype: str | None, **values
) -> dict:
    return {
        "user_id": user_id,
        "month": day,
        "archetype": archetype,
        "initial_archetype": "casual",
        "received_at": arrival_time(day, 32),
    } | values


def make_label_history(
    user_id: str, *archetypes: str | None, start: int = 0
) -> list[dict]:
    """Build one label row per month, skipping months whose archetype is None."""
    return [
        label(user_id, month(n), name)
        for n, name in enumerate(archetypes, start)
        if name
    ]


def make_bar(ticker: str | None, day: date | None, price: float, **values) -> dict:
    prices = dict.fromkeys(("open", "high", "low", "close"), price)
    metadata = {"received_at": arrival_time(day)}
    return {
        "date": day,
        "ticker": ticker,
        **prices,
        "volume": 1000.0,
        **metadata,
    } | values


def download(
    ticker: str | None, field: str | None, attempt: int, cells: Iterable[tuple]
) -> dict:
    cell_structs = [{"date": day, "value": value} for day, value in cells]
    return {"ticker": ticker, "field": field, "attempt": attempt, "cells": cell_structs}


def make_import_row(
    import_id: int, user_id: str | None = "a", **values: str | None
) -> dict:
    """Build an import row from valid defaults, overridden by ``values``."""
    defaults = {
        name: str(value) for name, value in snapshot("", date(2022, 1, 5)).items()
    }
    return defaults | {"import_id": import_id, "user_id": user_id} | values


def to_arrow_table(spec: TableSpec, rows: Iterable[dict]) -> pa.Table:
    schema = pa.schema(
        [(name, ARROW_TYPES[dtype]) for name, dtype in spec.columns.items()]
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark: SparkSession, spec: TableSpec, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(spec, rows))


def write_tables(data_dir: Path, **rows: list[dict]) -> str:
    """Write every input table to ``data_dir`` as Parquet. Tables not in ``rows`` are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for spec in INPUT_TABLES:
        pq.write_table(
            to_arrow_table(spec, rows.get(spec.name, [])),
            data_dir / f"{spec.name}.parquet",
        )
    return str(data_dir)


def get_file_mtimes(directory: Path | str) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of each part file under ``directory``."""
    return {file: file.stat().st_mtime_ns for file in Path(directory).rglob("part-*")}
