"""Directories, financial constants and hyperparameters, with defaults and environment overrides."""

import os
from collections.abc import Mapping
from dataclasses import dataclass, fields, replace
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

from foliomill.domain import (
    DEFAULT_BOOSTING_CONFIG,
    DEFAULT_DOWNLOAD_CONFIG,
    DEFAULT_FEE_CONFIG,
    DEFAULT_RISK_CONFIG,
    USER_BUCKETS,
    BoostingConfig,
    DownloadConfig,
    FeeConfig,
    RiskConfig,
)
from foliomill.sources.files import join
from foliomill.sources.universe import DEFAULT_TICKERS

# Environment variable parsers for types whose constructor can't parse a string.
PARSERS_BY_TYPE = {
    bool: lambda text: text.lower() in ("1", "true", "yes"),
    date: date.fromisoformat,
    tuple[str, ...]: lambda text: tuple(filter(None, map(str.strip, text.split(",")))),
}


@dataclass(frozen=True)
class Settings:
    """Pipeline settings. Override a field with the upper-case environment variable of the same name."""

    data_raw_dir: str = "data/raw"
    data_processed_dir: str = "data/processed"
    data_features_dir: str = "data/features"
    model_artifacts_dir: str = "models/artifacts"
    features_by_month: bool = False
    user_buckets: int = USER_BUCKETS

    price_tickers: tuple[str, ...] = DEFAULT_DOWNLOAD_CONFIG.tickers
    price_start: date = DEFAULT_DOWNLOAD_CONFIG.start
    price_end: date = DEFAULT_DOWNLOAD_CONFIG.end
    price_retries: int = DEFAULT_DOWNLOAD_CONFIG.max_retries
    price_min_tickers: int = DEFAULT_DOWNLOAD_CONFIG.min_tickers

    risk_free_annual_rate: float = DEFAULT_RISK_CONFIG.risk_free_rate
    annual_mgmt_fee: float = DEFAULT_FEE_CONFIG.annual_fee
    monthly_discount_rate: float = DEFAULT_FEE_CONFIG.monthly_discount_rate

    random_seed: int = DEFAULT_BOOSTING_CONFIG.seed
    gmm_max_components: int = 8
    boosting_trees: int = DEFAULT_BOOSTING_CONFIG.trees
    boosting_learning_rate: float = DEFAULT_BOOSTING_CONFIG.learning_rate
    boosting_leaves: int = DEFAULT_BOOSTING_CONFIG.leaves
    eligible_interventions: tuple[str, ...] = ()

    @classmethod
    def load(cls, base_dir: str, environ: Mapping[str, str] = os.environ) -> "Settings":
        """Apply the overrides in ``environ`` and resolve relative directories against ``base_dir``."""
        values = {}
        for field in fields(cls):
            env_value = environ.get(field.name.upper())
            value = (
                field.default
                if env_value is None
                else PARSERS_BY_TYPE.get(field.type, field.type)(env_value)
            )
            if field.name.endswith("_dir") and not _is_absolute(value):
                value = join(base_dir, value)
            values[field.name] = value
        return cls(**values)

    def with_folders_in(self, base_dir: str) -> "Settings":
        """Return a copy with every directory reset to its default path under ``base_dir``."""
        default_dirs = {
            f.name: join(base_dir, f.default)
            for f in fields(self)
            if f.name.endswith("_dir")
        }
        return replace(self, **default_dirs)

    @property
    def quarantine_dir(self) -> str:
        return join(self.data_processed_dir, "quarantine")

    @property
    def download(self) -> DownloadConfig:
        """Price download config. The single ticker ``default`` expands to ``DEFAULT_TICKERS``."""
        tickers = (
            DEFAULT_TICKERS
            if self.price_tickers == ("default",)
            else self.price_tickers
        )
        date_range = self.price_start, self.price_end
        return DownloadConfig(
            tickers, *date_range, self.price_retries, self.price_min_tickers
        )

    @property
    def risk(self) -> RiskConfig:
        return RiskConfig(risk_free_rate=self.risk_free_annual_rate)

    @property
    def fees(self) -> FeeConfig:
        return FeeConfig(self.annual_mgmt_fee, self.monthly_discount_rate)

    @property
    def boosting(self) -> BoostingConfig:
        return BoostingConfig(
            trees=self.boosting_trees,
            learning_rate=self.boosting_learning_rate,
            leaves=self.boosting_leaves,
            seed=self.random_seed,
        )


def read_env_file(path: str) -> dict[str, str]:
    """Parse the ``NAME=value`` lines of a local file. Return an empty dict if it does not exist."""
    if not Path(path).is_file():
        return {}
    lines = (
        line.strip() for line in Path(path).read_text(encoding="utf-8").splitlines()
    )
    pairs = (
        line.split("=", 1) for line in lines if "=" in line and not line.startswith("#")
    )
    return {name.strip().upper(): value.strip().strip("'\"") for name, value in pairs}


def _is_absolute(path: str) -> bool:
    return path.startswith("/") or bool(urlparse(path).scheme)
