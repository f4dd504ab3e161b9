"""Ticker universes built from download requests, user-supplied lists and liquidity rankings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_distinct,
    coalesce,
    col,
    count,
    desc,
    explode,
    lag,
    last_day,
    lit,
    median,
    posexplode_outer,
    row_number,
    transform,
    upper,
    when,
)

from tickloom.functions.text import strip, stripped_lines


def _empty_ticker_array() -> Column:
    return array().cast("array<string>")


def parse_ticker_file(text: Column) -> Column:
    """Parse one symbol per line, preserving order and skipping blank lines and ``#`` comments."""
    return F.filter(
        stripped_lines(text), lambda line: (line != "") & ~line.startswith("#")
    )


def override_requests(
    downloads: DataFrame,
    ticker_limit: int | None = None,
    ticker_file_text: str | None = None,
) -> DataFrame:
    """Override every download's ticker limit and ticker list with any values provided."""
    if ticker_limit is not None:
        downloads = downloads.withColumn("ticker_limit", lit(ticker_limit))
    if ticker_file_text is not None:
        overrides = {
            "arg_tickers": _empty_ticker_array(),
            "arg_ticker_file": lit(ticker_file_text),
        }
        downloads = downloads.withColumns(overrides)
    return downloads


def with_requested_tickers(downloads: DataFrame) -> DataFrame:
    """Add the ``tickers`` array and ``source``, the name of the column it came from.

    The highest-precedence available source is used, even if it has no valid symbols. A positive
    limit is applied before blanks and duplicates are removed.
    """
    sources = {
        "arg_tickers": when(F.size("arg_tickers") > 0, col("arg_tickers")),
        "arg_ticker_file": parse_ticker_file(col("arg_ticker_file")),
        "config_ticker_file": parse_ticker_file(col("config_ticker_file")),
        "config_tickers": coalesce("config_tickers", _empty_ticker_array()),
    }
    source = coalesce(
        *(when(entries.isNotNull(), name) for name, entries in sources.items())
    )
    limit = coalesce("ticker_limit", lit(0))
    truncated = F.filter(
        coalesce(*sources.values()), lambda _, i: (limit <= 0) | (i < limit)
    )
    symbols = transform(truncated, lambda entry: upper(strip(entry)))
    tickers = array_distinct(F.filter(symbols, lambda symbol: symbol != ""))
    return downloads.withColumns({"tickers": tickers, "source": source})


def resolve_universe(downloads: DataFrame) -> DataFrame:
    """Return one row per download and requested ticker, with its 0-based ``position``."""
    requests = with_requested_tickers(downloads)
    entries = requests.select(
        "download_id", "source", posexplode_outer("tickers").alias("position", "ticker")
    )
    return entries.dropna(subset="ticker").select(
        "download_id", "ticker", "position", "source"
    )


def find_downloads_without_tickers(downloads: DataFrame) -> DataFrame:
    """Return ``download_id`` and ``source`` for downloads whose resolved ticker list is empty."""
    requests = with_requested_tickers(downloads)
    return requests.where(F.size("tickers") == 0).select("download_id", "source")


def extract_distinct_tickers(texts: DataFrame) -> DataFrame:
    """Extract distinct symbols as ``ticker`` from a column of ticker file contents or lines."""
    entries = texts.select(explode(parse_ticker_file(texts[0])).alias("entry"))
    return entries.select(upper("entry").alias("ticker")).distinct()


def liquid_universe(bars: DataFrame, size: int, min_bars: int = 10) -> DataFrame:
    """Select each month's top ``size`` tickers by median traded value in the previous month.

    A ticker needs ``min_bars`` bars with a positive close and a valid volume in that month.
    ``is_new`` flags tickers absent from the previous month's universe. Ties are broken by ticker.
    """
    if size < 1:
        raise ValueError(f"The size of a universe must be positive, not {size}")
    valid_bars = bars.where(
        (col("ticker") != "") & (col("close") > 0) & (col("volume") >= 0)
    )
    monthly = valid_bars.groupBy(
        (last_day("date") + 1).alias("month_start"), "ticker"
    ).agg(
        count("*").alias("bars"),
        median(col("close") * col("volume")).alias("traded_value"),
    )
    # Spark also applies the rank limit before the shuffle, so no task gets all tickers of a month.
    ranking = Window.partitionBy("month_start").orderBy(desc("traded_value"), "ticker")
    last_selected = lag("month_start").over(
        Window.partitionBy("ticker").orderBy("month_start")
    )
    is_new = ~last_selected.eqNullSafe(add_months("month_start", -1))
    return (
        monthly.where(col("bars") >= min_bars)
        .withColumn("place", row_number().over(ranking))
        .where(col("place") <= size)
        .select(
            "month_start",
            "place",
            "ticker",
            "bars",
            "traded_value",
            is_new.alias("is_new"),
        )
    )
