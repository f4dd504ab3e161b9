"""Technical indicators, labels and the trend signal, computed from cleaned bars.

All of them use a window partitioned by ticker and ordered by date, so they need one shuffle and
one sort. Indicators read only the current and earlier bars; only the label columns look ahead.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lead,
    least,
    lit,
    row_number,
    stddev_samp,
    when,
)

from tickloom.functions.numeric import indicator, relative_change
from tickloom.functions.performance import date_ordered_window
from tickloom.schemas import BAR_COLUMNS
from tickloom.settings import FeatureSettings

# Moving averages of a constant price differ by rounding error, which must not count as a trend.
TREND_MARGIN = 1e-9


def _trailing_window(size: int) -> WindowSpec:
    return date_ordered_window(["ticker"]).rowsBetween(1 - size, 0)


def _choose_block_size(window_sizes: Sequence[int]) -> int:
    """Return the block size that minimises additions per bar; a lag costs about two additions."""

    def estimate_cost(block_size: int) -> int:
        return (
            block_size
            + 2 * (max(window_sizes) // block_size)
            + sum(size % block_size for size in window_sizes)
        )

    return min(range(1, max(window_sizes) + 1), key=estimate_cost)


def _moving_average(size: int, block_size: int, require_full: bool) -> Column:
    """Return the mean close over each ticker's last ``size`` bars.

    With ``require_full``, the result is null until the window is full.

    Spark re-aggregates a sliding frame for every row. To reduce that cost, the sum is built from
    lagged ``block_sum`` values (rolling sums of ``block_size`` closes) plus the remaining closes.
    """
    window = date_ordered_window(["ticker"])
    covered_rows = size - size % block_size
    sums = [
        F.lag("block_sum", offset, 0.0).over(window)
        for offset in range(0, covered_rows, block_size)
    ]
    if covered_rows < size:
        remainder_sum = F.sum("close").over(window.rowsBetween(1 - size, -covered_rows))
        sums.append(coalesce(remainder_sum, lit(0.0)))
    row_num = row_number().over(window)
    return sum(sums) / (
        when(row_num >= size, size) if require_full else least(row_num, lit(size))
    )


def _rolling_volatility(size: int, require_full: bool) -> Column:
    """Return the sample standard deviation of the last ``size`` daily returns.

    With ``require_full``, the result is null unless the window has ``size`` non-null returns.
    """
    stddev = stddev_samp("daily_return").over(_trailing_window(size))
    if require_full:
        return when(count("daily_return").over(_trailing_window(size)) == size, stddev)
    return stddev


def trend_signal(fast: int, slow: int) -> Column:
    """Return 1 whenever the fast average exceeds the slow one (not just at crossovers), else 0."""
    return indicator(col(f"ma{fast}") - col(f"ma{slow}") > TREND_MARGIN)


def with_features(
    bars: DataFrame, settings: FeatureSettings = FeatureSettings()
) -> DataFrame:
    """Add indicators and labels to every bar, with nulls where past or future bars are missing.

    The indicators are ``settings.names`` and the trend rule's ``baseline_prediction``. The labels
    are the ``future_return`` over the horizon, its direction ``label``, and its ``label_date``.
    """
    window = date_ordered_window(["ticker"])
    require_full = settings.full_windows
    block_size = _choose_block_size(settings.moving_averages)
    previous_volume = F.lag("volume").over(window)
    base_cols = {
        "daily_return": relative_change("close", F.lag("close").over(window)),
        "volume_change": when(
            previous_volume > 0, relative_change("volume", previous_volume)
        ),
        "future_return": relative_change(
            lead("close", settings.horizon).over(window), "close"
        ),
        "label_date": lead("date", settings.horizon).over(window),
        "block_sum": F.sum("close").over(_trailing_window(block_size)),
    }
    rolling_cols = {
        settings.volatility_name: _rolling_volatility(
            settings.volatility_window, require_full
        )
    }
    for size in settings.moving_averages:
        rolling_cols[f"ma{size}"] = _moving_average(size, block_size, require_full)
    for lag in settings.return_lags:
        rolling_cols[f"return_lag_{lag}"] = F.lag("daily_return", lag).over(window)
    is_up = col("future_return") > 0
    direction_cols = {
        "label": (
            is_up.cast("double") if settings.null_unknown_labels else indicator(is_up)
        ),
        "baseline_prediction": trend_signal(*settings.trend),
    }
    df = (
        bars.withColumns(base_cols)
        .withColumns(rolling_cols)
        .withColumns(direction_cols)
    )
    return df.drop("block_sum")


def build_feature_table(
    bars: DataFrame,
    settings: FeatureSettings = FeatureSettings(),
    extra: Sequence[str] = (),
) -> DataFrame:
    """Build the model input table, dropping bars with any null feature."""
    # Partial averages are never null. Skipping their null check lets Spark prune unused ones.
    non_nullable = () if settings.full_windows else settings.average_names
    nullable = [name for name in settings.names if name not in non_nullable]
    complete_bars = with_features(bars, settings).dropna(subset=nullable)
    bar_cols = [name for name in BAR_COLUMNS if name in bars.columns]
    target_cols = ("future_return", "label", "baseline_prediction")
    return complete_bars.select(*bar_cols, *target_cols, *settings.names, *extra)


def compute_latest_indicators(
    bars: DataFrame, settings: FeatureSettings = FeatureSettings()
) -> DataFrame:
    """Return each ticker's latest bar with its indicators.

    The input should include at least the last ``settings.lookback`` bars per ticker.
    """
    df = bars.withColumn(
        "next_date", lead("date").over(date_ordered_window(["ticker"]))
    )
    latest_bars = with_features(df, settings).where(isnull("next_date"))
    return latest_bars.select(*bars.columns, "baseline_prediction", *settings.names)
