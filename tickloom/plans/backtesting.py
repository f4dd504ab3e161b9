"""Jobs that backtest saved predictions, standalone or as the last stage of the full pipeline."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tickloom.concurrency import run_concurrently
from tickloom.models.classifiers import union_model_predictions
from tickloom.operators import backtest
from tickloom.operators.adjustments import get_periods_metadata
from tickloom.operators.archive import RESULT_FILES
from tickloom.plans.features import build_features
from tickloom.plans.outputs import OutputPaths
from tickloom.plans.training import train_models
from tickloom.schemas import get_run_key_columns
from tickloom.settings import (
    ALL_MODELS,
    LOGISTIC_REGRESSION,
    Settings,
    resolve_model_names,
)
from tickloom.sources.predictions import read_predictions
from tickloom.sources.scratch import cached
from tickloom.sources.tables import overwrite_csv
from tickloom.task_sizes import bounded_tasks

EQUITY_CURVE_FILE = "equity_curve.csv"


def _build_daily_portfolios(predictions: DataFrame, settings: Settings) -> DataFrame:
    keys = get_run_key_columns(predictions)
    valid_predictions = backtest.clean_predictions(
        predictions.drop("probability"), keys, by_ticker=True
    )
    positions = backtest.positions(
        valid_predictions, keys, settings.backtest.transaction_cost
    )
    return backtest.build_daily_portfolio(positions, keys)


def _overwrite_equity_curves(daily_portfolios: DataFrame, output: str) -> DataFrame:
    keys = get_run_key_columns(daily_portfolios)
    # Compounding already put each curve in a single partition, so no global sort is needed.
    curves = backtest.build_equity_curves(daily_portfolios, keys).sortWithinPartitions(
        *keys, "date"
    )
    return overwrite_csv(curves, f"{output}/{EQUITY_CURVE_FILE}")


def _run_backtest(predictions: DataFrame, output: str, settings: Settings) -> DataFrame:
    daily_portfolios = _build_daily_portfolios(predictions, settings)
    keys = get_run_key_columns(predictions)
    backtest_settings = replace(
        settings.backtest, **get_periods_metadata(predictions, "future_return")
    )
    compounded = backtest.compound_returns(daily_portfolios, keys)

    def write_report() -> DataFrame:
        # The report's many metrics make it slow to plan, so build it while the curves are computed.
        report = backtest.build_backtest_report(compounded, keys, backtest_settings)
        return overwrite_csv(report, f"{output}/{RESULT_FILES['backtest']}")

    with cached(compounded):
        saved_report, _ = run_concurrently(
            daily_portfolios.sparkSession,
            write_report,
            lambda: _overwrite_equity_curves(compounded, output),
        )
    return saved_report


def write_equity_curves(
    spark: SparkSession, predictions: str, output: str, settings: Settings = Settings()
) -> DataFrame:
    """Overwrite the equity curve report in the ``output`` directory, sorting each curve by date."""
    predictions_df = read_predictions(spark, predictions)
    with bounded_tasks(spark, predictions):
        return _overwrite_equity_curves(
            _build_daily_portfolios(predictions_df, settings), output
        )


def run_backtest(
    spark: SparkSession, predictions: str, output: str, settings: Settings = Settings()
) -> DataFrame:
    """Backtest every run and model in a prediction table against buy-and-hold.

    Overwrites the metrics report and the equity curves in the ``output`` directory, and returns
    the metrics report. ``settings.backtest`` sets the transaction cost.
    """
    predictions_df = read_predictions(spark, predictions)
    with bounded_tasks(spark, predictions):
        return _run_backtest(predictions_df, output, settings)


def forecast_and_backtest(
    spark: SparkSession,
    prices: str,
    output: str,
    model: str = LOGISTIC_REGRESSION,
    settings: Settings = Settings(),
    adjust: bool = False,
) -> DataFrame:
    """Build features from raw bars, train one model (or ``all``) and return the backtest report.

    Each stage reads the previous stage's result under ``output`` and overwrites its own, so the
    pipeline stops at the first failure and is safe to rerun. ``adjust`` first adjusts the prices
    for splits and dividends.
    """
    model_names = resolve_model_names(model)
    paths = OutputPaths(output)
    build_features(spark, prices, paths.features, settings=settings, adjust=adjust)
    train_models(spark, paths.features, output, model, settings)
    predictions_by_model = {
        name: read_predictions(spark, paths.predictions(name)) for name in model_names
    }
    predictions = (
        union_model_predictions(predictions_by_model)
        if model == ALL_MODELS
        else predictions_by_model[model]
    )
    with bounded_tasks(spark, *map(paths.predictions, model_names)):
        return _run_backtest(predictions, paths.results, settings)
