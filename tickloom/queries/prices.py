"""Queries that clean, load, audit and update price bars."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import adjustments, quality
from tickloom.operators.bars import select_first_tickers, filter_usable_bars
from tickloom.operators.price_files import validate_files
from tickloom.plans import ingest, updates
from tickloom.queries.inputs import bars, create_output_paths, table, table_path
from tickloom.sources.csv_files import read_csv_files
from tickloom.sources.scratch import scratch_folder


def clean_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed bars deduplicated by ticker and date, keeping the highest-volume bar."""
    return bars(spark, data_dir)


def first_n_tickers(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return all bars of the first ``count`` tickers alphabetically, for a smaller experiment."""
    return select_first_tickers(
        filter_usable_bars(table(spark, data_dir, "prices")), count
    )


def select_liquid_universe(
    spark: SparkSession, data_dir: str, size: int = 100
) -> DataFrame:
    """Select each month's top tickers by prior-month traded value, avoiding look-ahead bias."""
    ticker_file = f"{create_output_paths(spark).root}/tickers.txt"
    return ingest.select_liquid_universe(
        spark, table_path(data_dir, "prices"), ticker_file, size
    )


def adjusted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned bars with all prices adjusted for splits and dividends."""
    return adjustments.adjust_prices(bars(spark, data_dir))


def unadjusted_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stock splits that appear as spurious price jumps in the raw closes and features."""
    return adjustments.find_unadjusted_splits(bars(spark, data_dir))


def weekly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample to weekly bars, dated by the week-ending Sunday, for lower-frequency forecasts."""
    return adjustments.resample_bars(bars(spark, data_dir), "week")


def price_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each ticker's dropped rows and the remaining anomalies that may distort features."""
    return quality.build_quality_report(table(spark, data_dir, "prices"))


def trading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each ticker's trading days, which make its windows and labels span too long."""
    return quality.trading_gaps(table(spark, data_dir, "prices"))


def approx_ticker_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct ticker count of the raw prices per month, per year and overall."""
    return quality.compute_ticker_coverage(table(spark, data_dir, "prices"))


def load_price_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the bar table from CSV exports with differing headers."""
    source_path = table_path(data_dir, "price_files")
    return ingest.load_price_files(
        spark, source_path, create_output_paths(spark).raw_parquet
    )


def validate_price_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each CSV export's validation status, missing columns and usable row count."""
    return validate_files(read_csv_files(spark, table_path(data_dir, "price_files")))


def merge_price_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the price feed and return all bars, each marked as kept, replaced or inserted."""
    bars_path = scratch_folder(spark, "bars")
    updates.store_history(spark, table_path(data_dir, "prices"), bars_path)
    merged_df = updates.merge_updates(
        spark, table_path(data_dir, "price_updates"), bars_path
    )
    return merged_df.drop("fetched_at")


def bar_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each updated bar, for point-in-time backtests."""
    sources = table_path(data_dir, "prices"), table_path(data_dir, "price_updates")
    return updates.write_revision_history(
        spark, *sources, scratch_folder(spark, "revisions")
    )
