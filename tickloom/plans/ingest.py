"""Jobs that ingest vendor frames and CSV exports into the raw price table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode_outer, isnotnull

from tickloom.concurrency import run_concurrently
from tickloom.operators import adjustments, universe, vendor
from tickloom.operators.bars import deduplicate_bars, filter_usable_bars
from tickloom.operators.price_files import file_rows, skipped_files
from tickloom.plans.outputs import get_sidecar_path, report_findings
from tickloom.schemas import BAR_COLUMNS, require_columns
from tickloom.sources.csv_files import read_csv_files
from tickloom.sources.filesystem import (
    has_glob_match,
    read_text,
    require_path,
    write_text,
)
from tickloom.sources.folders import list_folder
from tickloom.sources.partitioned import PartitionedTable, is_partitioned_table
from tickloom.sources.pieces import read_chunks
from tickloom.sources.scratch import materialize
from tickloom.sources.tables import (
    is_parquet,
    has_low_scan_parallelism,
    read_parquet,
    overwrite_csv,
    overwrite_parquet,
    create_literal_df,
)


def read_csv_rows(spark: SparkSession, path: str, output: str) -> DataFrame:
    """Read usable rows from CSV exports, listing skipped files in a report next to ``output``."""
    files = read_csv_files(spark, path)
    report_findings(
        skipped_files(files),
        "Skipped price files",
        get_sidecar_path(output, "skipped.csv"),
    )
    return file_rows(files)


def _is_plain_parquet(spark: SparkSession, path: str) -> bool:
    return not is_partitioned_table(spark, path) and (
        is_parquet(path) or has_glob_match(spark, path, "*.parquet")
    )


def read_periods(spark: SparkSession, path: str) -> dict[str, int]:
    """Return the ``periods_per_year`` metadata of resampled bars, or ``{}`` for daily bars."""
    if not _is_plain_parquet(spark, path):
        return {}
    return adjustments.get_periods_metadata(spark.read.parquet(path), "close")


def read_usable_bars(spark: SparkSession, path: str, output: str) -> DataFrame:
    """Read typed, usable bars from a partitioned table or Parquet files, keeping duplicates.

    Any other path is read with ``read_csv_rows``.
    """
    require_path(spark, path, "raw prices")
    if is_partitioned_table(spark, path):
        bars = PartitionedTable.open(spark, path).read()
        require_columns(bars, BAR_COLUMNS, "prices")
        return bars.select(*BAR_COLUMNS)
    if _is_plain_parquet(spark, path):
        return filter_usable_bars(spark.read.parquet(path))
    return read_csv_rows(spark, path, output)


def read_bars(spark: SparkSession, path: str, output: str) -> DataFrame:
    """Read usable bars, deduplicated by ticker and date. Partitioned tables are already unique."""
    usable_bars = read_usable_bars(spark, path, output)
    return (
        usable_bars
        if is_partitioned_table(spark, path)
        else deduplicate_bars(usable_bars)
    )


def load_price_files(spark: SparkSession, files: str, output: str) -> DataFrame:
    """Overwrite a Parquet bar table with the deduplicated bars from a directory of CSV exports."""
    return overwrite_parquet(
        deduplicate_bars(read_csv_rows(spark, files, output)), output
    )


def restate_prices(
    spark: SparkSession,
    prices: str,
    output: str,
    adjust: bool = False,
    interval: str | None = None,
) -> DataFrame:
    """Overwrite a Parquet bar table with the cleaned raw prices, optionally adjusted or resampled.

    ``adjust`` adjusts for splits and dividends, and ``interval`` (e.g. ``week``) resamples the
    daily bars. The result can be used in place of the raw prices in any other job.
    """
    bars = read_bars(spark, prices, output)
    if adjust:
        bars = adjustments.adjust_prices(bars)
    if interval is not None:
        bars = adjustments.resample_bars(bars, interval)
    return overwrite_parquet(bars, output)


def resolve_universe(
    spark: SparkSession, downloads: str, report_path: str
) -> DataFrame:
    """Return each download's requested tickers, listing downloads with none at ``report_path``."""
    requests = read_parquet(spark, downloads, "downloads")
    empty_downloads = universe.find_downloads_without_tickers(requests)
    report_findings(empty_downloads, "Downloads without tickers", report_path)
    return universe.resolve_universe(requests)


def select_liquid_universe(
    spark: SparkSession, prices: str, ticker_file: str, size: int = 100
) -> DataFrame:
    """Select each month's most liquid tickers, and write the latest month's to a ticker file."""
    members = universe.liquid_universe(read_bars(spark, prices, ticker_file), size)
    members = materialize(members, "liquid-universe")
    latest_members = members.where(
        col("month_start") == members.agg(F.max("month_start")).first()[0]
    )
    lines = (f"{row.ticker}\n" for row in latest_members.orderBy("place").take(size))
    write_text(spark, ticker_file, "".join(lines))
    return members


def read_watchlist(
    spark: SparkSession, watchlist: str | None, watchlist_file: str | None
) -> DataFrame | None:
    """Read tickers from the comma-separated ``watchlist``, falling back to ``watchlist_file``.

    Returns None if neither is given. Raises ``ValueError`` if the list contains no tickers.
    """
    if watchlist is None and watchlist_file is None:
        return None
    if watchlist or watchlist_file is None:
        text_df = create_literal_df(
            spark, [(watchlist.replace(",", "\n"),)], "text string"
        )
    else:
        require_path(spark, watchlist_file, "ticker file")
        text_df = read_chunks(list_folder(spark, watchlist_file), is_csv=False).select(
            "content"
        )
    tickers = materialize(universe.extract_distinct_tickers(text_df), "watchlist")
    if tickers.isEmpty():
        raise ValueError("The watchlist names no ticker")
    return tickers


def reshape_frames(
    requests: DataFrame, download_rows: str
) -> tuple[DataFrame, DataFrame]:
    """Return the vendor download plans and the bars unpivoted from ``download_rows``."""
    rows = read_parquet(requests.sparkSession, download_rows, "download rows")
    if has_low_scan_parallelism(requests.sparkSession, download_rows):
        rows = rows.hint("rebalance")
    plans = materialize(vendor.plan_downloads(requests), "download-plans")
    return plans, vendor.unpivot_to_bars(plans, rows)


def _ticker_file_text(spark: SparkSession, path: str) -> str:
    require_path(spark, path, "ticker file")
    return read_text(spark, path)


def ingest_downloads(
    spark: SparkSession,
    downloads: str,
    download_rows: str,
    output_parquet: str,
    output_csv: str,
    ticker_limit: int | None = None,
    ticker_file: str | None = None,
    start: date | None = None,
    end: date | None = None,
    watchlist: str | None = None,
    watchlist_file: str | None = None,
) -> DataFrame:
    """Overwrite the raw price table (Parquet and CSV) with the bars from all vendor downloads.

    If given, ``ticker_limit`` and ``ticker_file`` (one symbol per line) override each download's
    request. ``start`` is inclusive and ``end`` is exclusive. The resulting bars are filtered to
    the tickers in ``watchlist`` (e.g. ``ABC,DEF``), falling back to ``watchlist_file``, if either
    is set. Rejected downloads, and requested or watchlist tickers without data, are listed in
    sidecar reports next to the Parquet table.
    """
    watchlist_df = read_watchlist(spark, watchlist, watchlist_file)
    ticker_text = _ticker_file_text(spark, ticker_file) if ticker_file else None
    original_requests = read_parquet(spark, downloads, "downloads")
    requests = universe.override_requests(original_requests, ticker_limit, ticker_text)
    plans, bars = reshape_frames(requests, download_rows)
    if start is not None:
        bars = bars.where(col("date") >= start)
    if end is not None:
        bars = bars.where(col("date") < end)
    if watchlist_df is not None:
        bars = bars.join(watchlist_df, "ticker", "left_semi").select(*bars.columns)
    saved_bars = overwrite_parquet(bars, output_parquet)
    if watchlist_df is not None:
        missing_tickers = watchlist_df.join(
            saved_bars.select("ticker").distinct(), "ticker", "left_anti"
        )
        report_findings(
            missing_tickers,
            "Listed tickers without bars",
            get_sidecar_path(output_parquet, "absent.csv"),
        )
    problems = (
        vendor.audit_downloads(plans, saved_bars)
        .select(
            "download_id",
            "status",
            explode_outer("empty_tickers").alias("empty_ticker"),
        )
        .where((col("status") != "ok") | isnotnull("empty_ticker"))
    )
    report_path = get_sidecar_path(output_parquet, "problems.csv")
    run_concurrently(
        spark,
        lambda: overwrite_csv(saved_bars, output_csv),
        lambda: report_findings(
            problems, "Rejected downloads and tickers without data", report_path
        ),
    )
    return saved_bars
