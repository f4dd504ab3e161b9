"""Column lists and schemas for the tables shared between jobs."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

MEASURES = ("open", "high", "low", "close", "adj_close", "volume")
BAR_KEY = ("date", "ticker")
BAR_COLUMNS = (*BAR_KEY, *MEASURES)
REQUIRED_BAR_COLUMNS = ("date", "ticker", "open", "high", "low", "close", "volume")
REQUIRED_PREDICTION_COLUMNS = ("date", "ticker", "future_return", "label", "prediction")
RUN_KEY = ("run_id", "model")
SERIES_KEY = ("series_id", "strategy")

BARS_SCHEMA = (
    "date date, ticker string, open double, high double, low double, close double, "
    "adj_close double, volume double"
)
PRICE_UPDATES_SCHEMA = f"update_id bigint, fetched_at timestamp, {BARS_SCHEMA}"
TEXT_FILES_SCHEMA = "path string, content string"
PREDICTIONS_SCHEMA = (
    "run_id string, model string, date date, ticker string, close double, future_return double, "
    "label double, prediction double, baseline_prediction double, probability array<double>, "
    "raw_prediction array<double>"
)
PORTFOLIO_RETURNS_SCHEMA = (
    "series_id bigint, strategy string, date date, daily_return double"
)

# A vendor request, with its four ticker list sources in order of precedence and the two-level
# column header of the wide-format response, followed by the schema of the response rows.
DOWNLOADS_SCHEMA = (
    "download_id bigint, arg_tickers array<string>, arg_ticker_file string, "
    "config_ticker_file string, config_tickers array<string>, ticker_limit int, "
    "header array<struct<level_0 string, level_1 string>>"
)
DOWNLOAD_ROWS_SCHEMA = "download_id bigint, bar_time string, cells array<string>"

BENCHMARK_TIMINGS_SCHEMA = "sweep_id bigint, engine string, ticker_count int, partitions int, runtime_seconds double"
INSTANCE_USAGE_SCHEMA = (
    "usage_id bigint, run_id string, instance_type string, hours double, instances int"
)


def require_columns(df: DataFrame, required: Iterable[str], table_name: str) -> None:
    """Raise ``ValueError`` listing any required columns missing from ``df``. Runs no Spark job."""
    present = set(df.columns)
    missing = [name for name in required if name not in present]
    if missing:
        raise ValueError(
            f"Missing required columns in {table_name}: {', '.join(missing)}"
        )


def get_run_key_columns(predictions: DataFrame) -> list[str]:
    """Return the run key columns in ``predictions``, or an empty list for a single-run table."""
    return [name for name in RUN_KEY if name in predictions.columns]
