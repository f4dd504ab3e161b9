"""Data quality reports on the completeness and plausibility of price data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    lag,
    last,
    lit,
    posexplode,
    sort_array,
    struct,
    trunc,
    when,
    xxhash64,
)

from tickloom.functions.clock import utc_date, utc_hour
from tickloom.functions.numeric import relative_change
from tickloom.functions.performance import preceding_dates_window, date_ordered_window
from tickloom.operators.bars import (
    DEDUP_ORDER,
    clean_closes,
    is_usable,
    cast_bars,
    filter_usable_bars,
)
from tickloom.schemas import BAR_KEY

# 2^14 registers give a standard error of 0.8 percent with a sketch of about 8 KB.
_SKETCH_BITS = 14


def build_quality_report(raw_bars: DataFrame) -> DataFrame:
    """Count the rows dropped by cleaning and the anomalies in the remaining bars, per ticker."""
    daily_stats = (
        cast_bars(raw_bars)
        .groupBy(*BAR_KEY)
        .agg(
            count("*").alias("raw_rows"),
            count_if(is_usable()).alias("usable_rows"),
            F.max(when(is_usable(), struct(*DEDUP_ORDER))).alias("bar"),
        )
        .select(*BAR_KEY, "raw_rows", "usable_rows", "bar.*")
    )
    close = col("close")
    has_bar = isnotnull("close")
    previous_close = last(close, ignorenulls=True).over(
        preceding_dates_window(["ticker"])
    )
    return (
        daily_stats.withColumn("previous_close", previous_close)
        .groupBy("ticker")
        .agg(
            F.sum("raw_rows").alias("raw_rows"),
            F.sum(col("raw_rows") - col("usable_rows")).alias("incomplete_rows"),
            (F.sum("usable_rows") - count(close)).alias("duplicate_rows"),
            count(close).alias("bars"),
            count_if(close <= 0).alias("nonpositive_closes"),
            count_if(col("high") < col("low")).alias("inverted_ranges"),
            (count(close) - count_if(col("volume") > 0)).alias("unusable_volumes"),
            count_if(close == col("previous_close")).alias("stale_closes"),
            F.min(when(has_bar, col("date"))).alias("first_date"),
            F.max(when(has_bar, col("date"))).alias("last_date"),
        )
    )


def trading_gaps(raw_bars: DataFrame) -> DataFrame:
    """Find gaps between a ticker's consecutive bars during which other tickers traded."""
    # The calendar has one row per trading day, so it stays small regardless of the bar count.
    dates = filter_usable_bars(raw_bars).agg(
        sort_array(collect_set("date")).alias("dates")
    )
    calendar = dates.select(posexplode("dates").alias("day", "date"))
    closes = clean_closes(raw_bars)
    window = date_ordered_window(["ticker"])
    intervals = closes.join(broadcast(calendar), "date").select(
        "ticker",
        lag("date").over(window).alias("last_date"),
        col("date").alias("resume_date"),
        (col("day") - lag("day").over(window) - 1).alias("missing_days"),
        relative_change("close", lag("close").over(window)).alias("gap_return"),
    )
    return intervals.where(col("missing_days") > 0)


def compute_ticker_coverage(raw_bars: DataFrame) -> DataFrame:
    """Count usable rows and approximate distinct tickers per month, per year and overall.

    The table is scanned once; yearly and overall estimates merge the monthly HyperLogLog sketches.
    """
    # Hash tickers first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("ticker"), _SKETCH_BITS)
    monthly_stats = (
        filter_usable_bars(raw_bars)
        .groupBy(trunc("date", "month").alias("month"))
        .agg(count("*").alias("row_count"), sketch.alias("sketch"))
    )
    month = date_format("month", "yyyy-MM")
    year = date_format("month", "yyyy")
    return (
        monthly_stats.withColumn("period", explode(array(month, year, lit("all"))))
        .groupBy("period")
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("tickers"),
        )
    )


def select_monitoring_fields(updates: DataFrame) -> DataFrame:
    """Select the monitoring fields of each message; ``ticker`` is null for rejected messages."""
    return cast_bars(updates).select(
        utc_hour("fetched_at").alias("window_start"),
        "update_id",
        when(is_usable(), col("ticker")).alias("ticker"),
        (is_usable() & (col("date") < utc_date("fetched_at"))).alias("is_late"),
    )


def aggregate_hourly_activity(messages: DataFrame) -> DataFrame:
    """Count total, rejected and late messages and distinct tickers per UTC hour.

    Redelivered messages are deduplicated before counting.
    """
    return (
        messages.distinct()
        .groupBy("window_start")
        .agg(
            count("*").alias("updates"),
            count_if(isnull("ticker")).alias("rejected"),
            count_if("is_late").alias("late"),
            count_distinct("ticker").alias("tickers"),
        )
    )
