"""Input tables shared by most plans."""

from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from foliomill.domain import DEFAULT_RISK_CONFIG, RiskConfig
from foliomill.functions.monthly import trade_frequency
from foliomill.operators.benchmark import build_trading_calendar
from foliomill.operators.matrix import (
    FEATURE_INPUTS,
    feature_matrix,
    compute_monthly_features,
)
from foliomill.operators.portfolio import compute_monthly_avg_aum, portfolio_features
from foliomill.operators.validation import filter_valid_rows
from foliomill.operators.versions import get_current_rows, get_current_rows_for_entities
from foliomill.sources.parquet import read_table
from foliomill.sources.tables import MARKET, SNAPSHOTS, STATES, PanelSpec


@dataclass(frozen=True)
class InputTables:
    """Cleaned views over a data directory. Invalid and superseded rows are silently dropped.

    Set ``received_before`` for a point-in-time view of the rows received before that timestamp.
    """

    spark: SparkSession
    folder: str
    terms: RiskConfig = DEFAULT_RISK_CONFIG
    received_before: datetime | None = None
    _opened: dict[str, DataFrame] = field(default_factory=dict, init=False, repr=False)

    def raw(self, spec: PanelSpec) -> DataFrame:
        """Return a raw table. Its files are listed only once, so every use reads the same files."""
        if spec.name not in self._opened:
            self._opened[spec.name] = read_table(self.spark, self.folder, spec)
        df = self._opened[spec.name]
        if self.received_before is None:
            return df
        return df.filter(col("received_at") < self.received_before)

    def valid(self, spec: PanelSpec) -> DataFrame:
        """Return valid rows without deduplicating, saving a shuffle if only key presence matters."""
        return filter_valid_rows(self.raw(spec), spec)

    def daily(self, *columns: str) -> DataFrame:
        """Return the current snapshots' key and ``columns``, or all columns if none are given."""
        return get_current_rows(self.raw(SNAPSHOTS), SNAPSHOTS, columns)

    def histories(self, users_df: DataFrame, *columns: str) -> DataFrame:
        """Like ``daily``, but filtered to ``users_df``, which holds distinct ``user_id`` values."""
        return get_current_rows_for_entities(
            users_df, self.raw(SNAPSHOTS), SNAPSHOTS, columns
        )

    def states(self) -> DataFrame:
        return get_current_rows(self.raw(STATES), STATES, STATES.measures)

    def closes(self) -> DataFrame:
        return get_current_rows(self.raw(MARKET), MARKET, ["close"])

    def calendar(self) -> DataFrame:
        return build_trading_calendar(self.closes(), terms=self.terms)

    def assets(self) -> DataFrame:
        return compute_monthly_avg_aum(self.daily("aum"))

    def account_months(self) -> DataFrame:
        """Return portfolio features and trade frequency, which need no history or market data."""
        return portfolio_features(
            self.daily(*FEATURE_INPUTS), trade_frequency=trade_frequency()
        )

    def features(self) -> DataFrame:
        """Return the feature table without labels."""
        return compute_monthly_features(
            self.daily(*FEATURE_INPUTS), self.calendar(), self.terms
        )

    def matrix(
        self, users_df: DataFrame | None = None, **extra_aggs: Column
    ) -> DataFrame:
        """Return the feature table plus monthly ``extra_aggs``, for ``users_df`` or all users."""
        if users_df is None:
            daily_df = self.daily(*FEATURE_INPUTS)
        else:
            daily_df = self.histories(users_df, *FEATURE_INPUTS)
        return feature_matrix(
            daily_df, self.calendar(), self.states(), self.terms, **extra_aggs
        )
