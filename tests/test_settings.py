"""Tests for settings and the command-line interface."""

import pytest

from foliomill import cli
from foliomill.domain import (
    DEFAULT_BOOSTING_CONFIG,
    DEFAULT_FEE_CONFIG,
    DEFAULT_RISK_CONFIG,
)
from foliomill.settings import Settings, read_env_file
from foliomill.sources.tables import STATES
from tests.rows import make_df, month, make_label_history, snapshot, write_tables


def test_defaults():
    settings = Settings.load("/srv/book", {})
    assert settings.data_raw_dir == "/srv/book/data/raw"
    assert settings.model_artifacts_dir == "/srv/book/models/artifacts"
    assert (settings.risk, settings.fees, settings.boosting) == (
        DEFAULT_RISK_CONFIG,
        DEFAULT_FEE_CONFIG,
        DEFAULT_BOOSTING_CONFIG,
    )


def test_env_vars_override_defaults(monkeypatch):
    monkeypatch.setenv("DATA_RAW_DIR", "elsewhere")
    monkeypatch.setenv("DATA_FEATURES_DIR", "hdfs:///features")
    monkeypatch.setenv("RISK_FREE_ANNUAL_RATE", "0.01")
    monkeypatch.setenv("RANDOM_SEED", "7")
    settings = Settings.load("file:///book/")
    assert settings.data_raw_dir == "file:///book/elsewhere"
    assert settings.data_features_dir == "hdfs:///features"
    assert (settings.risk.risk_free_rate, settings.boosting.seed) == (0.01, 7)


def test_price_download_is_configurable():
    env = {"PRICE_TICKERS": "SPY, TLT", "PRICE_END": "2025-01-01", "PRICE_RETRIES": "0"}
    config = Settings.load("/srv/book", env).download
    assert (config.tickers, config.end.year, config.max_retries) == (
        ("SPY", "TLT"),
        2025,
        0,
    )
    assert (
        len(Settings.load("/srv/book", {"PRICE_TICKERS": "default"}).download.tickers)
        == 50
    )


def test_read_env_file(tmp_path):
    (tmp_path / "env").write_text(
        "# fee=1\n\nannual_mgmt_fee = '0.005'\nDATA_RAW_DIR=a=b\n"
    )
    values = read_env_file(str(tmp_path / "env"))
    assert values == {"ANNUAL_MGMT_FEE": "0.005", "DATA_RAW_DIR": "a=b"}
    assert read_env_file(str(tmp_path / "absent")) == {}


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main(["--home", str(tmp_path), *args])


def test_commands_share_configured_directories(run, awkward_dir, tmp_path):
    assert run("ingest", str(tmp_path / "nowhere")) == 1
    assert run("ingest", awkward_dir) == 0
    assert run("validate", "--strict") == 1
    assert run("backfill", "2022-03") == 0
    assert (tmp_path / "data/features/feature_matrix.parquet/month=2022-03-01").is_dir()


def test_stream_command_processes_available_data(spark, run, tmp_path, capsys):
    make_df(spark, STATES, make_label_history("a", "casual", "active")).write.parquet(
        str(tmp_path / "feed")
    )
    assert run("stream", "archetype_moves", str(tmp_path / "feed")) == 0
    assert "|2022-02-01|casual    |active  |1  |" in capsys.readouterr().out


def test_list_command_prints_jobs_with_descriptions(run, capsys):
    assert run("list") == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert {"feature_matrix", "full_refresh", "stream_latest_risk"} < set(descriptions)
    assert "read_features" not in descriptions and all(
        text.endswith(".") for text in descriptions.values()
    )


def test_run_command_applies_settings_to_named_report(
    spark, run, tmp_path, monkeypatch
):
    monkeypatch.setenv("ANNUAL_MGMT_FEE", "0.12")
    data_dir = write_tables(
        tmp_path / "in", portfolio_snapshots=[snapshot("a", month(0), 100.5)]
    )
    assert run("run", "realized_ltv", data_dir, "--output", str(tmp_path)) == 0
    output_df = spark.read.parquet(str(tmp_path / "realized_ltv.parquet"))
    assert output_df.first().ltv_12 == pytest.approx(1)
