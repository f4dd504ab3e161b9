"""Tests for settings loading and the command-line interface."""

from pathlib import Path

import pytest

from tests.support import day, read_report
from tickloom import cli
from tickloom.settings import FeatureSettings, Settings, SplitSettings


def test_example_settings_match_defaults():
    example_path = Path(__file__).parent.parent / "settings.example.toml"
    assert Settings.load(str(example_path)) == Settings()


def test_settings_precedence_is_overrides_then_file_then_defaults(tmp_path):
    settings_path = tmp_path / "settings.toml"
    settings_path.write_text(
        "[features]\nhorizon = 2\nreturn_lags = [4]\n[hourly_rates]\nbig = 2.0\n"
    )
    overrides = [
        "features.horizon=3",
        "split.train_end=2024-01-06",
        "hourly_rates.t3_large=1",
    ]
    settings = Settings.load(str(settings_path), overrides)
    assert settings.features == FeatureSettings(return_lags=(4,), horizon=3)
    assert settings.split == SplitSettings(train_end=day(5))
    assert settings.hourly_rates == {"t3_medium": 0.0418, "t3_large": 1, "big": 2}
    assert Settings.load(changes=['split.train_end=""']).split.train_end is None


@pytest.mark.parametrize(
    "change",
    [
        "features.horizont=1",
        "features.horizon=0",
        "features.moving_averages=[5, 5]",
        "features.trend_windows=[5, 7]",
        "split.train_fraction=1",
        "sweep.ticker_counts=[]",
        'storage.period="week"',
        "model_inputs=[]",
    ],
)
def test_rejects_invalid_settings(change):
    with pytest.raises(ValueError):
        Settings.load(changes=[change])


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command, "--help"])
    assert f"tickloom {command}" in capsys.readouterr().out


def test_stages_can_run_individually(spark, odd_dir, tmp_path):
    prices_path = f"{odd_dir}/prices.parquet"
    features_path = f"{tmp_path}/features"
    output_dir = str(tmp_path)
    predictions_path = f"{output_dir}/data/predictions/baseline_predictions.parquet"
    cli.main(
        [
            "features",
            "--prices",
            prices_path,
            "--output",
            features_path,
            "--partitions",
            "2",
        ]
    )
    cli.main(
        [
            "train",
            "--features",
            features_path,
            "--output",
            output_dir,
            "--model",
            "baseline",
        ]
    )
    cost_override = "backtest.transaction_cost=0.02"
    cli.main(
        [
            "backtest",
            "--predictions",
            predictions_path,
            "--output",
            output_dir,
            "--set",
            cost_override,
        ]
    )
    report = read_report(tmp_path / "backtest_metrics.csv")
    assert [row["transaction_cost"] for row in report] == ["0.02", "0.02"]


def test_rental_costs_use_configured_hourly_rates(spark, odd_dir, tmp_path):
    usage_path = f"{odd_dir}/instance_usage.parquet"
    report_path = str(tmp_path / "costs.csv")
    rate_override = "hourly_rates.T3_LARGE=2"
    cli.main(
        [
            "rental-costs",
            "--usage",
            usage_path,
            "--report",
            report_path,
            "--set",
            rate_override,
        ]
    )
    rates = {
        row["instance_type"]: row["hourly_rate_usd"] for row in read_report(report_path)
    }
    assert (rates["T3_LARGE"], rates["t3_large"], rates["t3.large"]) == (
        "2.0",
        "0.0835",
        "",
    )


def test_query_command_prints_and_writes_results(spark, odd_dir, tmp_path, capsys):
    output_dir = str(tmp_path / "costs")
    cli.main(
        ["query", "--name", "fleet_cost", "--tables", odd_dir, "--output", output_dir]
    )
    assert "hourly_rate_usd" in capsys.readouterr().out
    assert spark.read.parquet(output_dir).count() == 80
