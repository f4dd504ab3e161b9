"""Queries that backtest forecast-based trading strategies and report their performance."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import backtest, strategies
from tickloom.plans import backtesting, training
from tickloom.queries.inputs import (
    closes,
    create_output_paths,
    create_outputs_with_features,
    table,
    table_path,
)
from tickloom.schemas import RUN_KEY
from tickloom.settings import ALL_MODELS, BASELINE, LOGISTIC_REGRESSION


def clean_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate predictions to one tradable row per run, model, ticker and date."""
    return backtest.clean_predictions(table(spark, data_dir, "predictions"))


def _build_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    predictions = table(spark, data_dir, "predictions").drop("probability")
    return backtest.positions(backtest.clean_predictions(predictions))


def _build_daily_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    return backtest.build_daily_portfolio(_build_positions(spark, data_dir))


def backtest_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's daily position, trade, cost and return for the long/cash strategy."""
    trade_columns = (
        "prediction",
        "previous_position",
        "trade_size",
        "transaction_cost",
    )
    return _build_positions(spark, data_dir).select(
        *RUN_KEY, "ticker", "date", *trade_columns, "strategy_return", "buy_hold_return"
    )


def equity_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compound each run's daily portfolio returns into strategy and buy-and-hold equity curves."""
    predictions_path = table_path(data_dir, "predictions")
    return backtesting.write_equity_curves(
        spark, predictions_path, create_output_paths(spark).results
    )


def backtest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report return and risk metrics per run and model, net of costs, against buy-and-hold."""
    predictions_path = table_path(data_dir, "predictions")
    return backtesting.run_backtest(
        spark, predictions_path, create_output_paths(spark).results
    )


def trend_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the trend rule end to end against buy-and-hold over the test period."""
    prices_path = table_path(data_dir, "prices")
    output_dir = create_output_paths(spark).root
    return backtesting.forecast_and_backtest(spark, prices_path, output_dir, BASELINE)


def forecast_and_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the default classifier end to end against buy-and-hold over the test period."""
    prices_path = table_path(data_dir, "prices")
    output_dir = create_output_paths(spark).root
    return backtesting.forecast_and_backtest(
        spark, prices_path, output_dir, LOGISTIC_REGRESSION
    )


def backtest_all_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest all three models end to end and compare them, net of costs, in one report."""
    prices_path = table_path(data_dir, "prices")
    output_dir = create_output_paths(spark).root
    return backtesting.forecast_and_backtest(spark, prices_path, output_dir, ALL_MODELS)


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a classifier that is retrained every quarter, as it would be in production."""
    paths = create_outputs_with_features(spark, data_dir)
    predictions_path = paths.predictions("walk_forward")
    training.write_walk_forward_predictions(spark, paths.features, predictions_path)
    return backtesting.run_backtest(spark, predictions_path, paths.results)


def active_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's beta, alpha and information ratio relative to the benchmark."""
    return backtest.active_performance(_build_daily_portfolios(spark, data_dir))


def ticker_backtests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each ticker individually and compute its contribution to the run's portfolio."""
    return backtest.ticker_backtests(_build_positions(spark, data_dir))


def round_trip_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily positions into round-trip trades, each with its return and cost."""
    return backtest.round_trip_trades(_build_positions(spark, data_dir))


def transaction_cost_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each model across a range of transaction costs."""
    return strategies.cost_sweep(_build_daily_portfolios(spark, data_dir))


def break_even_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the break-even transaction cost for each run and model."""
    return strategies.break_even_cost(_build_daily_portfolios(spark, data_dir))


def probability_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest several probability thresholds for going long, to help select one."""
    return strategies.threshold_sweep(clean_predictions(spark, data_dir))


def trend_window_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the trend rule over a grid of fast and slow windows, in and out of sample."""
    return strategies.trend_window_grid(closes(spark, data_dir))


def top_k_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest holding each day's top three tickers by probability, net of turnover costs."""
    return strategies.top_k_portfolio(clean_predictions(spark, data_dir))


def unrebalanced_buy_hold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare buy-and-hold with drifting weights against the daily rebalanced benchmark."""
    return strategies.unrebalanced_buy_hold(clean_predictions(spark, data_dir))
