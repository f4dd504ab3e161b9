"""Queries that run a stream over all available input and return its output table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickloom.queries.inputs import train_and_save_default_model, table_path
from tickloom.sources.partitioned import read_table
from tickloom.sources.scratch import scratch_folder
from tickloom.streaming import bars, monitoring, signals


def _run_stream_to_completion(
    spark: SparkSession, follow: Callable[..., StreamingQuery], *sources: str
) -> DataFrame:
    stream_dir = scratch_folder(spark, "stream")
    follow(
        spark, *sources, f"{stream_dir}/table", f"{stream_dir}/checkpoint"
    ).awaitTermination()
    return read_table(spark, f"{stream_dir}/table", "stream table")


def stream_latest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each bar from the live price feed."""
    bars_df = _run_stream_to_completion(
        spark, bars.follow_latest_bars, table_path(data_dir, "price_updates")
    )
    return bars_df.drop("change")


def stream_price_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest incoming CSV exports and return one bar per ticker and date, with its source file."""
    return _run_stream_to_completion(
        spark, bars.follow_price_files, table_path(data_dir, "price_files")
    )


def stream_trend_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest indicators and trend signal for each ticker updated by the feed."""
    sources = table_path(data_dir, "prices"), table_path(data_dir, "price_updates")
    return _run_stream_to_completion(spark, signals.follow_trend_signals, *sources)


def stream_model_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next day for each updated ticker with a model saved before the stream starts."""
    model_path = train_and_save_default_model(spark, data_dir)
    sources = table_path(data_dir, "prices"), table_path(data_dir, "price_updates")
    return _run_stream_to_completion(
        spark, signals.follow_forecasts, *sources, model_path
    )


def stream_feed_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of price feed messages, rejected messages, late bars and tickers."""
    return _run_stream_to_completion(
        spark, monitoring.follow_feed_activity, table_path(data_dir, "price_updates")
    )


def stream_prediction_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's monthly confusion matrix, accuracy and F1 from streamed predictions."""
    predictions_path = table_path(data_dir, "predictions")
    return _run_stream_to_completion(
        spark, monitoring.follow_prediction_quality, predictions_path
    )


def stream_portfolio_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portfolio's equity and drawdown from daily returns that arrive out of order."""
    returns_path = table_path(data_dir, "portfolio_returns")
    return _run_stream_to_completion(
        spark, monitoring.follow_portfolio_risk, returns_path
    )
