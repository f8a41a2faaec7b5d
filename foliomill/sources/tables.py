"""Schemas, keys and validation rules for the tables that the library reads and writes."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from foliomill.domain import ARCHETYPES, FEATURES, LABELS, PRICE_FIELDS
from foliomill.sources.rules import (
    ValidationRule,
    range_rule,
    column_order_rule,
    not_missing_rule,
    allowed_values_rule,
    is_present_sql,
)


@dataclass(frozen=True, kw_only=True)
class TableSpec:
    """A table's name, required columns with their SQL types, and row-level validation rules."""

    name: str
    columns: Mapping[str, str]
    rules: tuple[ValidationRule, ...] = ()

    def schema(self, column_names: Iterable[str] | None = None) -> str:
        """Return a DDL schema string for ``column_names``, or all declared columns by default."""
        return ", ".join(
            f"{name} {self.columns[name]}" for name in column_names or self.columns
        )


@dataclass(frozen=True, kw_only=True)
class PanelSpec(TableSpec):
    """A feed keyed by entity and period that may contain duplicate keys.

    Deduplication keeps the valid row that ranks highest by the ``precedence`` columns. ``tidy``
    maps columns to SQL expressions that normalize valid rows before they are compared.
    """

    entity: str
    period: str
    precedence: tuple[str, ...]
    tidy: Mapping[str, str] = field(default_factory=dict)
    max_gap_days: int | None = None

    @property
    def key(self) -> tuple[str, str]:
        return self.entity, self.period

    @property
    def content(self) -> tuple[str, ...]:
        """All columns except the ``received_at`` timestamp."""
        return tuple(name for name in self.columns if name != "received_at")

    @property
    def measures(self) -> tuple[str, ...]:
        """The non-key columns except ``received_at``, in order of precedence."""
        return tuple(name for name in self.precedence if name != "received_at")


_RECEIVED_AT_COLUMN = {"received_at": "timestamp"}
_UNIT_INTERVAL_BOUND = "BETWEEN 0 AND 1"

_SNAPSHOT_MEASURES = {
    "aum": "double",
    "num_positions": "bigint",
    "top_holding_pct": "double",
    "cash_pct": "double",
    "realized_pnl": "double",
    "unrealized_pnl": "double",
    "num_trades_today": "bigint",
    "margin_used": "double",
}
_SNAPSHOT_COLUMNS = {"user_id": "string", "date": "date", **_SNAPSHOT_MEASURES}

SNAPSHOTS = PanelSpec(
    name="portfolio_snapshots",
    columns=_SNAPSHOT_COLUMNS | _RECEIVED_AT_COLUMN,
    entity="user_id",
    period="date",
    precedence=("received_at", *_SNAPSHOT_MEASURES),
    max_gap_days=1,
    rules=(
        *(
            not_missing_rule(name, sql_type)
            for name, sql_type in _SNAPSHOT_COLUMNS.items()
        ),
        range_rule("aum", "double", ">= 0"),
        range_rule("num_positions", "bigint", ">= 1"),
        range_rule("top_holding_pct", "double", _UNIT_INTERVAL_BOUND),
        range_rule("cash_pct", "double", _UNIT_INTERVAL_BOUND),
        range_rule("num_trades_today", "bigint", ">= 0"),
        range_rule("margin_used", "double", ">= 0"),
    ),
)

_STATE_COLUMNS = {
    "user_id": "string",
    "month": "date",
    **dict.fromkeys(LABELS, "string"),
}

STATES = PanelSpec(
    name="user_states",
    columns=_STATE_COLUMNS | _RECEIVED_AT_COLUMN,
    entity="user_id",
    period="month",
    precedence=("received_at", *LABELS),
    tidy={"month": "trunc(month, 'month')"},
    rules=(
        *(
            not_missing_rule(name, sql_type)
            for name, sql_type in _STATE_COLUMNS.items()
        ),
        *(allowed_values_rule(name, ARCHETYPES) for name in LABELS),
    ),
)

_BAR_COLUMNS = {
    "date": "date",
    "ticker": "string",
    **dict.fromkeys(PRICE_FIELDS, "double"),
}

MARKET = PanelSpec(
    name="market_data",
    columns=_BAR_COLUMNS | _RECEIVED_AT_COLUMN,
    entity="ticker",
    period="date",
    precedence=("received_at", "close", "open", "high", "low", "volume"),
    tidy={"volume": f"if({is_present_sql('volume', 'double')}, volume, NULL)"},
    # A long weekend closes the market for up to four days.
    max_gap_days=5,
    rules=(
        *(
            not_missing_rule(name, sql_type)
            for name, sql_type in _BAR_COLUMNS.items()
            if name != "volume"
        ),
        *(
            range_rule(name, "double", "> 0")
            for name in ("open", "high", "low", "close")
        ),
        range_rule("volume", "double", ">= 0"),
        column_order_rule("high", "low"),
    ),
)

RAW_TABLES = (SNAPSHOTS, STATES, MARKET)

TICKER_UNIVERSE = TableSpec(
    name="ticker_universe",
    columns={"ticker": "string", "asset_class": "string"},
)

PRICE_DOWNLOADS = TableSpec(
    name="price_downloads",
    columns={
        "ticker": "string",
        "field": "string",
        "attempt": "int",
        "cells": "array<struct<date:string,value:double>>",
    },
)

# A sheet's date and price columns vary by feed and are resolved by name.
PRICE_SHEETS = TableSpec(name="price_sheets", columns={"download_id": "bigint"})

SNAPSHOT_IMPORTS = TableSpec(
    name="snapshot_imports",
    columns={"import_id": "bigint", **dict.fromkeys(_SNAPSHOT_COLUMNS, "string")},
)

INTERVENTIONS = TableSpec(
    name="interventions",
    columns={
        "intervention_id": "bigint",
        "user_id": "string",
        "intervention_type": "string",
        "assigned_at": "timestamp",
        "outcome": "double",
    },
)

_REQUIRED_FEATURE_BOUNDS = {
    "hhi": _UNIT_INTERVAL_BOUND,
    "enp": ">= 1",
    "turnover_rate": ">= 0",
    "cash_drag": _UNIT_INTERVAL_BOUND,
    "avg_aum": "> 0",
    "trade_frequency": ">= 0",
    "weekend_trade_ratio": _UNIT_INTERVAL_BOUND,
    "max_drawdown": _UNIT_INTERVAL_BOUND,
}
_OPTIONAL_FEATURE_BOUNDS = {
    "drs": "BETWEEN -1 AND 1",
    "deposit_regularity": ">= 0",
    "portfolio_beta": "BETWEEN -5 AND 5",
}

FEATURE_MATRIX = TableSpec(
    name="feature_matrix",
    columns={
        "user_id": "string",
        "month": "date",
        **dict.fromkeys(FEATURES, "double"),
        **dict.fromkeys(LABELS, "string"),
    },
    rules=(
        *(
            ValidationRule(name, f"{name} {bound}")
            for name, bound in _REQUIRED_FEATURE_BOUNDS.items()
        ),
        *(
            ValidationRule(name, f"{name} {bound}", f"{name} IS NOT NULL")
            for name, bound in _OPTIONAL_FEATURE_BOUNDS.items()
        ),
        *(
            ValidationRule(name, allowed_values_rule(name, ARCHETYPES).holds)
            for name in LABELS
        ),
    ),
)
