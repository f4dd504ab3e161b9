"""Casting, validation and deduplication of daily price bars.

Cleaning leaves one bar per ticker and date. A ticker's row count is then bounded by the number of
dates, regardless of raw input size, so downstream windows can safely partition by ticker.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    isnotnull,
    posexplode,
    sort_array,
    upper,
)

from tickloom.functions.casts import as_date, as_number
from tickloom.operators.ordered import OrderedGroups, greatest_per_key
from tickloom.schemas import (
    BAR_COLUMNS,
    BAR_KEY,
    MEASURES,
    REQUIRED_BAR_COLUMNS,
    require_columns,
)
from tickloom.sources.scratch import materialize

# Deduplication keeps the bar that ranks highest on these columns. Volume comes first because it
# accumulates through the trading day.
DEDUP_ORDER = ("volume", "close", "open", "high", "low", "adj_close")

# Maximum number of tickers to select in a single task and broadcast.
MAX_BROADCAST_TICKERS = 1_000_000


def standardize_columns(raw: DataFrame) -> DataFrame:
    """Lower-case and validate column names. A missing ``adj_close`` column defaults to ``close``."""
    renamed = raw.toDF(*(name.lower() for name in raw.columns))
    require_columns(renamed, REQUIRED_BAR_COLUMNS, "prices")
    return (
        renamed
        if "adj_close" in renamed.columns
        else renamed.withColumn("adj_close", col("close"))
    )


def cast_bars(raw: DataFrame) -> DataFrame:
    """Cast dates and measures and upper-case tickers. Invalid or non-finite values become null."""
    bars = standardize_columns(raw)
    return bars.withColumns(
        {"date": as_date(bars, "date"), "ticker": upper(col("ticker").cast("string"))}
        | {name: as_number(bars, name) for name in MEASURES}
    )


def is_usable() -> Column:
    """Check that the columns required downstream (date, ticker and close) are non-null."""
    return isnotnull("date") & isnotnull("ticker") & isnotnull("close")


def filter_usable_bars(raw: DataFrame) -> DataFrame:
    """Cast raw bars and keep the valid rows, without deduplicating."""
    return cast_bars(raw).where(is_usable())


def deduplicate_bars(bars: DataFrame) -> DataFrame:
    """Keep one bar per ticker and date, independent of input row order."""
    return greatest_per_key(bars, BAR_KEY, DEDUP_ORDER).select(*BAR_COLUMNS)


def deduplicate_closes(bars: DataFrame) -> DataFrame:
    """Deduplicate bars, keeping only ``volume`` and ``close`` to halve the scan and shuffle."""
    return greatest_per_key(bars, BAR_KEY, DEDUP_ORDER[:2])


def clean_bars(raw: DataFrame) -> DataFrame:
    """Cast raw bars, drop incomplete rows and deduplicate by ticker and date."""
    return deduplicate_bars(filter_usable_bars(raw))


def clean_closes(raw: DataFrame) -> DataFrame:
    """Return cleaned closes and volumes, the only measures needed to compute features."""
    return deduplicate_closes(filter_usable_bars(raw))


def _rank_first_tickers(tickers: DataFrame, count: int) -> DataFrame:
    if count <= MAX_BROADCAST_TICKERS:
        return broadcast(
            tickers.orderBy("ticker")
            .limit(count)
            .agg(sort_array(collect_list("ticker")).alias("tickers"))
            .select(posexplode("tickers").alias("index", "ticker"))
            .select("ticker", (col("index") + 1).alias("ticker_rank"))
        )
    tickers = materialize(tickers, "tickers")
    ranked = OrderedGroups.measure(tickers, [], ["ticker"]).tally(
        tickers, rank=F.count("*")
    )
    rank = (col("rank_before") + 1).cast("int").alias("ticker_rank")
    return ranked.where(col("rank_before") < count).select("ticker", rank)


def select_first_tickers(valid_bars: DataFrame, count: int) -> DataFrame:
    """Return clean bars for the first ``count`` tickers in code point order, with ``ticker_rank``.

    Tickers are selected with a column-pruned scan, and only their rows are shuffled to deduplicate.
    """
    if count < 1:
        raise ValueError(f"The number of tickers must be positive, not {count}")
    selected_tickers = _rank_first_tickers(
        valid_bars.select("ticker").distinct(), count
    )
    selected_bars = valid_bars.select(*BAR_COLUMNS).join(selected_tickers, "ticker")
    deduplicated = greatest_per_key(
        selected_bars, (*BAR_KEY, "ticker_rank"), DEDUP_ORDER
    )
    return deduplicated.select(*BAR_COLUMNS, "ticker_rank")
