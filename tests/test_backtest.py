"""Tests for backtests and risk metrics: worked examples, edge cases and report-writing jobs."""

from pathlib import Path

import pytest
from pyspark.sql.functions import avg, col

from tests.support import (
    NAN,
    assert_same_rows,
    day,
    make_dataframe,
    read_report,
    to_tuples,
    write_parquet,
)
from tickloom.operators import backtest, risk
from tickloom.plans import backtesting
from tickloom.plans.outputs import OutputPaths
from tickloom.queries import backtests
from tickloom.settings import BacktestSettings, Settings

SCHEMA = (
    "ticker string, date date, future_return double, label double, prediction double"
)
PREDICTION_ROWS = [
    ("A", day(1), 0.10, 1.0, 1.0),
    ("A", day(2), -0.05, 0.0, 1.0),
    ("A", day(3), 0.02, 1.0, 0.0),
    ("A", day(4), None, 0.0, 1.0),
    ("B", day(1), -0.02, 0.0, 0.0),
    ("B", day(2), -0.04, 0.0, 1.0),
    ("B", day(3), 0.06, 1.0, 1.0),
]


def _run_backtest(spark, tmp_path, rows, settings=Settings()):
    predictions_path = write_parquet(tmp_path / "predictions.parquet", rows, SCHEMA)
    return backtesting.run_backtest(
        spark, predictions_path, str(tmp_path / "results"), settings
    )


def test_report_matches_worked_example(spark, tmp_path):
    shared = (0.5, 0.571429, 0.001, 2, 6)
    model = (3, 0.031299, 12.314260, 3.539413, -0.0455, 0.666667, 0.011167, 0.050083)
    buy_hold = (3, 0.032928, 14.201422, 3.773886, -0.045, 0.666667, 0.011667, 0.049075)
    expected = [
        ("model_long_cash", *model, *shared),
        ("equal_weight_buy_hold", *buy_hold, *shared),
    ]
    assert_same_rows(
        _run_backtest(spark, tmp_path, PREDICTION_ROWS), expected, tolerance=1e-6
    )


def test_rerun_overwrites_reports_and_sorts_equity_curve_by_date(spark, tmp_path):
    _run_backtest(spark, tmp_path, PREDICTION_ROWS[:1])
    _run_backtest(spark, tmp_path, PREDICTION_ROWS[::-1])
    assert len(read_report(tmp_path / "results/backtest_metrics.csv")) == 2
    equity_curve = read_report(tmp_path / "results/equity_curve.csv")
    assert [row["date"] for row in equity_curve] == [
        "2024-01-02",
        "2024-01-03",
        "2024-01-04",
    ]
    returns = [float(row["strategy_return"]) for row in equity_curve]
    assert returns == pytest.approx([0.0495, -0.0455, 0.0295])


def test_always_long_without_costs_matches_buy_and_hold(spark, tmp_path):
    zero_cost = Settings(backtest=BacktestSettings(transaction_cost=0))
    model, buy_hold = to_tuples(
        _run_backtest(
            spark, tmp_path, [(*row[:-1], 1.0) for row in PREDICTION_ROWS], zero_cost
        )
    )
    assert model[1:] == buy_hold[1:]


def test_no_valid_rows_yields_zero_metrics_for_both_strategies(spark, tmp_path):
    report = _run_backtest(spark, tmp_path, PREDICTION_ROWS[3:4]).drop(
        "strategy", "transaction_cost"
    )
    assert to_tuples(report) == [(0,) * 12] * 2


def test_drops_missing_predictions_before_clipping(spark):
    rows = [
        ("A", day(n), 0.1, 1.0, value)
        for n, value in enumerate([-1.0, 0.7, 2.0, None, NAN])
    ]
    cleaned_df = backtest.clean_predictions(
        make_dataframe(spark, rows, SCHEMA), keys=[]
    )
    assert_same_rows(cleaned_df.select("prediction"), [(0.0,), (0.7,), (1.0,)])


def test_raises_on_missing_predictions_path_or_columns(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="predictions"):
        backtesting.run_backtest(spark, str(tmp_path / "none"), str(tmp_path))
    with pytest.raises(ValueError, match="predictions: date, label$"):
        backtest.clean_predictions(
            make_dataframe(spark, PREDICTION_ROWS, SCHEMA).drop("label", "date"),
            keys=[],
        )


@pytest.mark.parametrize(
    ("returns", "measure", "expected"),
    [
        ([-0.5, 0.1], "max_drawdown", 0),
        ([0.1, -1.0, 0.5], "cumulative_return", -1),
        ([0.1, -2.0], "annualized_return", None),
        ([0.3], "sharpe_ratio", 0),
        ([0.1] * 40, "daily_volatility", 0),
        ([0.1, None], "win_rate", 0.5),
        ([], "annualized_return", 0),
    ],
)
def test_return_metrics_handle_edge_cases(spark, returns, measure, expected):
    rows = [(day(day_offset), value) for day_offset, value in enumerate(returns)]
    returns_df = make_dataframe(spark, rows, "date date, daily_return double")
    assert risk.summarize_returns(returns_df, keys=[]).first()[measure] == expected


def test_pipeline_backtests_trained_model_and_supports_reruns(
    spark, market_dir, tmp_path
):
    paths = OutputPaths(str(tmp_path))
    backtesting.forecast_and_backtest(
        spark, f"{market_dir}/prices.parquet", paths.root, "baseline"
    )
    report = backtesting.forecast_and_backtest(
        spark, f"{market_dir}/prices.parquet", paths.root
    )
    assert_same_rows(report, backtests.forecast_and_backtest(spark, market_dir))
    predictions_df = spark.read.parquet(paths.predictions("logistic_regression"))
    is_correct = (col("prediction") == col("label")).cast("double")
    accuracy = (
        predictions_df.dropna(subset="future_return").agg(avg(is_correct)).first()[0]
    )
    assert report.first().accuracy == pytest.approx(accuracy) and accuracy > 0.55
    assert Path(paths.model("logistic_regression")).exists()


def test_pipeline_stops_at_first_failed_stage(spark, market_dir, tmp_path):
    paths = OutputPaths(str(tmp_path))
    settings = Settings(model_inputs=("ma7",))
    with pytest.raises(ValueError, match="features: ma7"):
        prices_path = f"{market_dir}/prices.parquet"
        backtesting.forecast_and_backtest(
            spark, prices_path, paths.root, settings=settings
        )
    assert Path(paths.features).exists() and not Path(paths.results).exists()


def test_backtest_all_models_matches_individual_backtests(spark, market_dir):
    report = backtests.backtest_all_models(spark, market_dir)
    assert report.count() == 6
    for model_name, query in (
        ("baseline", backtests.trend_rule_backtest),
        ("logistic_regression", backtests.forecast_and_backtest),
    ):
        assert_same_rows(
            report.where(report.model == model_name).drop("model"),
            query(spark, market_dir),
        )
