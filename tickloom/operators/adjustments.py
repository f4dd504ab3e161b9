"""Split and dividend adjustment of clean bars, and resampling to longer intervals."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    desc,
    first,
    isnotnull,
    lag,
    last,
    lit,
    max_by,
    min_by,
    product,
    trunc,
    try_divide,
    when,
)

from tickloom.functions.numeric import relative_change
from tickloom.functions.performance import (
    full_series_window,
    date_ordered_window,
    cumulative_window,
)

# Number of periods per year for each resampling interval.
PERIODS_PER_YEAR_BY_INTERVAL = {"week": 52, "month": 12, "quarter": 4, "year": 1}
_PERIODS_METADATA_KEY = "periods_per_year"

# Dividends change the adjustment factor by a few percent. The smallest common split is 5-for-4.
MIN_SPLIT_RATIO = 1.2


def _adjustment_factor() -> Column:
    close = col("close")
    adj_close = col("adj_close")
    return when((close > 0) & (adj_close > 0), adj_close / close)


def adjust_prices(bars: DataFrame) -> DataFrame:
    """Scale each bar's prices by its ``adjustment`` factor, ``adj_close / close``.

    This prevents splits from appearing as price crashes in features. Missing factors are
    forward-filled per ticker, then back-filled; a ticker with no factors is left unchanged.
    Volume is adjusted for all subsequent splits, but not for dividends.
    """
    raw_factor = _adjustment_factor()
    window = date_ordered_window(["ticker"])
    adjustment = coalesce(
        last(raw_factor, ignorenulls=True).over(cumulative_window(["ticker"])),
        first(raw_factor, ignorenulls=True).over(full_series_window(["ticker"])),
        lit(1.0),
    )
    scaled = {
        name: col(name) * col("adjustment") for name in ("open", "high", "low", "close")
    }
    scaled["adj_close"] = scaled["close"]
    ratio = try_divide("adjustment", lag("adjustment").over(window))
    split_ratio = when(
        ~ratio.between(1 / MIN_SPLIT_RATIO, MIN_SPLIT_RATIO), ratio
    ).otherwise(1.0)
    descending_window = Window.partitionBy("ticker").orderBy(desc("date"))
    future_window = descending_window.rowsBetween(Window.unboundedPreceding, -1)
    scaled["volume"] = col("volume") * coalesce(
        product("split").over(future_window), lit(1.0)
    )
    with_factors = bars.withColumn("adjustment", adjustment).withColumn(
        "split", split_ratio
    )
    return with_factors.withColumns(scaled).drop("split")


def find_unadjusted_splits(
    bars: DataFrame, min_ratio: float = MIN_SPLIT_RATIO
) -> DataFrame:
    """Return bars where a jump in the adjustment factor indicates a spurious ``daily_return``.

    ``split_ratio`` is the number of new shares per old share: below 1 for a reverse split.
    """
    window = date_ordered_window(["ticker"])
    with_factors = bars.withColumn("adjustment", _adjustment_factor()).dropna(
        subset="adjustment"
    )
    changes = with_factors.select(
        "ticker",
        "date",
        try_divide("adjustment", lag("adjustment").over(window)).alias("split_ratio"),
        relative_change("close", lag("close").over(window)).alias("daily_return"),
        relative_change("adj_close", lag("adj_close").over(window)).alias(
            "adjusted_return"
        ),
    )
    return changes.where(~col("split_ratio").between(1 / min_ratio, min_ratio))


def get_periods_metadata(df: DataFrame, column: str) -> dict[str, int]:
    """Return a column's ``periods_per_year`` metadata entry, as set by resampling, or ``{}``."""
    metadata = df.schema[column].metadata if column in df.columns else {}
    return {
        key: value for key, value in metadata.items() if key == _PERIODS_METADATA_KEY
    }


def resample_bars(bars: DataFrame, interval: str = "week") -> DataFrame:
    """Aggregate to one bar per ticker and interval, with the daily bar count in ``days``.

    Each bar is dated on its interval's last calendar day to avoid look-ahead bias. ``close``
    carries ``periods_per_year`` metadata, which features and predictions propagate to the backtest.
    """
    if interval not in PERIODS_PER_YEAR_BY_INTERVAL:
        raise ValueError(
            f"Unknown interval {interval!r}; use one of {', '.join(PERIODS_PER_YEAR_BY_INTERVAL)}"
        )

    def date_if_not_null(name: str) -> Column:
        return when(isnotnull(name), col("day"))

    start = trunc("day", interval)
    periods = PERIODS_PER_YEAR_BY_INTERVAL[interval]
    next_start = start + 7 if interval == "week" else add_months(start, 12 // periods)
    return (
        bars.withColumnRenamed("date", "day")
        .groupBy((next_start - 1).alias("date"), "ticker")
        .agg(
            min_by("open", date_if_not_null("open")).alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            max_by("close", "day").alias(
                "close", metadata={_PERIODS_METADATA_KEY: periods}
            ),
            max_by("adj_close", date_if_not_null("adj_close")).alias("adj_close"),
            F.sum("volume").alias("volume"),
            count("*").alias("days"),
        )
    )
