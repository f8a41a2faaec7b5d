"""Business constants and financial assumptions shared across the library."""

import math
from dataclasses import dataclass
from datetime import UTC, date, datetime

# Customer archetypes. The first three are in ascending order of value.
CASUAL, ACTIVE, HIGH_VALUE, CHURNED = ARCHETYPES = (
    "casual",
    "active",
    "high_value",
    "churned",
)
NON_CHURNED_ARCHETYPES = (CASUAL, ACTIVE, HIGH_VALUE)
UPGRADABLE_ARCHETYPES = (CASUAL, ACTIVE)

# Group labels that reports use in addition to the archetypes.
UNLABELLED = "unlabelled"
ALL_USERS_LABEL = "all"

BENCHMARK_TICKER = "SPY"
PRICE_FIELDS = ("open", "high", "low", "close", "volume")

# Analysis period. The end date is exclusive.
PERIOD_START = date(2022, 1, 1)
PERIOD_END = date(2024, 1, 1)

# First month of the holdout set for models with a time-based train/test split.
HOLDOUT_START = date(2023, 7, 1)

# Default cutoff for incremental jobs: rows received at or after it form the latest batch.
LAST_DELIVERY = datetime(2023, 12, 1, tzinfo=UTC)

# Default number of bucket partitions for live tables keyed by user.
USER_BUCKETS = 8

# A daily return above this is too large for a market move and is treated as a deposit.
DEPOSIT_THRESHOLD = 0.02

# Columns of the feature table, in schema order.
USER_MONTH_KEY = ("user_id", "month")
PORTFOLIO_FEATURES = (
    "hhi",
    "enp",
    "turnover_rate",
    "cash_drag",
    "aum_growth_mom",
    "avg_aum",
)
BEHAVIOR_FEATURES = (
    "trade_frequency",
    "drs",
    "deposit_regularity",
    "weekend_trade_ratio",
)
RISK_FEATURES = ("sharpe_ratio", "sortino_ratio", "max_drawdown", "portfolio_beta")
FEATURES = PORTFOLIO_FEATURES + BEHAVIOR_FEATURES + RISK_FEATURES
LABELS = ("archetype", "initial_archetype")

# Null by design until an account has enough history.
ROLLING_FEATURES = ("sharpe_ratio", "sortino_ratio", "portfolio_beta")

# Deposit regularity covers the full history, so using it as a predictor would leak future data.
PREDICTORS = tuple(name for name in FEATURES if name != "deposit_regularity")


@dataclass(frozen=True)
class RiskConfig:
    """Rolling risk parameters. Windows count trading-day rows; minimums count non-null returns."""

    risk_free_rate: float = 0.045
    trading_days_per_year: int = 252
    ratio_window: int = 90
    ratio_min_returns: int = 30
    beta_window: int = 60
    beta_min_returns: int = 20
    beta_limit: float = 5.0

    @property
    def daily_risk_free_rate(self) -> float:
        return self.risk_free_rate / self.trading_days_per_year


@dataclass(frozen=True)
class FeeConfig:
    """Fee rate, discount rate and horizons (in months) for computing discounted revenue."""

    annual_fee: float = 0.0025
    monthly_discount_rate: float = 0.005
    horizons: tuple[int, ...] = (12, 24)

    @property
    def monthly_fee(self) -> float:
        return self.annual_fee / 12


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for gradient-boosted trees."""

    trees: int = 300
    learning_rate: float = 0.05
    leaves: int = 31
    min_leaf_rows: int = 20
    seed: int = 42

    @property
    def depth(self) -> int:
        """Tree depth that best approximates ``leaves``, since trees are grown level-wise."""
        return round(math.log2(self.leaves))


@dataclass(frozen=True)
class DownloadConfig:
    """Price feed request parameters. If ``tickers`` is empty, the ``ticker_universe`` table is used.

    ``end`` is exclusive. A download needs only ``min_tickers`` tickers to be published, since a few
    in any basket are usually delisted.
    """

    tickers: tuple[str, ...] = ()
    start: date = PERIOD_START
    end: date = PERIOD_END
    max_retries: int = 2
    min_tickers: int = 45


DEFAULT_DOWNLOAD_CONFIG = DownloadConfig()
DEFAULT_RISK_CONFIG = RiskConfig()
DEFAULT_FEE_CONFIG = FeeConfig()
DEFAULT_BOOSTING_CONFIG = BoostingConfig()
