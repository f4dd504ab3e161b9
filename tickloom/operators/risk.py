"""Return and risk analysis of any number of daily return series.

A series has one row per date, so the number of dates bounds the size of every window partition.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    lead,
    least,
    lit,
    max_by,
    product,
    stddev_samp,
    struct,
    trunc,
    when,
    year,
)

from tickloom.functions import performance
from tickloom.functions.numeric import finite, ratio_or_zero
from tickloom.functions.performance import date_ordered_window, cumulative_window
from tickloom.schemas import SERIES_KEY
from tickloom.settings import BacktestSettings

# Keeps floating-point error from counting as a drawdown when equity returns to its peak.
DRAWDOWN_TOLERANCE = 1e-12

CURRENT_RISK_SCHEMA = (
    "series_id bigint, strategy string, periods bigint, last_date date, equity double, "
    "peak_equity double, drawdown double, max_drawdown double"
)


def known_returns(returns: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Deduplicate by series and date, keeping the largest finite ``daily_return`` or null."""
    return returns.groupBy(*keys, "date").agg(
        F.max(finite("daily_return")).alias("daily_return")
    )


def fill_missing_returns(
    returns: DataFrame, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Deduplicate by series and date, and fill null or non-finite returns with zero."""
    return known_returns(returns, keys).fillna(0.0, subset="daily_return")


def with_equity(
    series: DataFrame, keys: Sequence[str], prefix: str = "daily"
) -> DataFrame:
    """Compound ``<prefix>_return`` into ``<prefix>_equity`` and add ``<prefix>_drawdown``."""
    equity_col = f"{prefix}_equity"
    equity_df = series.withColumn(
        equity_col, performance.equity(col(f"{prefix}_return"), keys)
    )
    # The peak starts at the first day's equity, not at the starting capital.
    peak = F.max(equity_col).over(cumulative_window(keys))
    return equity_df.withColumn(
        f"{prefix}_drawdown", performance.drawdown(col(equity_col), peak)
    )


def summary_aggregates(prefix: str, settings: BacktestSettings) -> list[Column]:
    """Build the standard aggregates over the output of ``with_equity`` for ``prefix``."""
    returns = col(f"{prefix}_return")
    periods_per_year = settings.periods_per_year
    return [
        count("*").alias("periods"),
        performance.cumulative_return(returns).alias("cumulative_return"),
        performance.annualized_return(returns, periods_per_year).alias(
            "annualized_return"
        ),
        performance.sharpe_ratio(
            returns, periods_per_year, settings.risk_free_rate
        ).alias("sharpe_ratio"),
        performance.max_drawdown(col(f"{prefix}_drawdown")).alias("max_drawdown"),
        performance.win_rate(returns).alias("win_rate"),
        performance.mean_return(returns).alias("mean_daily_return"),
        performance.volatility(returns).alias("daily_volatility"),
    ]


def summarize_returns(
    returns: DataFrame,
    keys: Sequence[str] = SERIES_KEY,
    settings: BacktestSettings = BacktestSettings(),
) -> DataFrame:
    """Compute one row of return and risk metrics per series."""
    series = with_equity(fill_missing_returns(returns, keys), keys)
    return series.groupBy(*keys).agg(*summary_aggregates("daily", settings))


def compute_observed_ratios(
    returns: DataFrame,
    risk_free_percents: Sequence[int] = (0, 4),
    keys: Sequence[str] = SERIES_KEY,
    periods_per_year: int = BacktestSettings.periods_per_year,
) -> DataFrame:
    """Compute win rate and Sharpe ratio per annual risk-free rate, ignoring missing returns."""
    daily_return = col("daily_return")
    rate_metrics = (
        struct(
            lit(percent).alias("risk_free_percent"),
            count("*").alias("periods"),
            count(daily_return).alias("observed_periods"),
            performance.sharpe_ratio(
                daily_return, periods_per_year, percent / 100
            ).alias("sharpe_ratio"),
            performance.win_rate(daily_return).alias("win_rate"),
        )
        for percent in risk_free_percents
    )
    metrics = (
        known_returns(returns, keys)
        .groupBy(*keys)
        .agg(array(*rate_metrics).alias("rates"))
    )
    return metrics.select(*keys, inline("rates"))


def monthly_returns(returns: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Compute compounded monthly and year-to-date returns for each series."""
    monthly = (
        fill_missing_returns(returns, keys)
        .groupBy(*keys, trunc("date", "month").alias("month_start"))
        .agg(
            count("*").alias("periods"),
            performance.cumulative_return(col("daily_return")).alias("month_return"),
        )
    )
    ytd_window = Window.partitionBy(*keys, year("month_start")).orderBy("month_start")
    growth_factor = product(1 + col("month_return")).over(ytd_window)
    return monthly.withColumn("year_to_date_return", growth_factor - 1)


def rolling_risk(
    returns: DataFrame,
    periods: int = 20,
    keys: Sequence[str] = SERIES_KEY,
    periods_per_year: int = BacktestSettings.periods_per_year,
) -> DataFrame:
    """Compute return, volatility and Sharpe ratio over a trailing window of ``periods`` dates."""
    rolling_window = date_ordered_window(keys).rowsBetween(1 - periods, 0)
    daily_return = col("daily_return")
    volatility = coalesce(stddev_samp(daily_return).over(rolling_window), lit(0.0))
    rolling_metrics = fill_missing_returns(returns, keys).select(
        *keys,
        "date",
        count(daily_return).over(rolling_window).cast("int").alias("window_periods"),
        (product(1 + daily_return).over(rolling_window) - 1).alias("window_return"),
        volatility.alias("volatility"),
        avg(daily_return).over(rolling_window).alias("mean"),
    )
    sharpe_ratio = math.sqrt(periods_per_year) * ratio_or_zero("mean", "volatility")
    return rolling_metrics.withColumn("sharpe_ratio", sharpe_ratio).drop("mean")


def drawdown_episodes(
    returns: DataFrame, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Find each contiguous period below the running peak, with its trough and recovery dates."""
    drawdown = col("daily_drawdown")
    in_drawdown = drawdown < -DRAWDOWN_TOLERANCE
    # Gaps and islands: rows in one episode share the same running count of days at the peak.
    episode_rows = with_equity(fill_missing_returns(returns, keys), keys).withColumns(
        {
            "episode": count_if(~in_drawdown).over(cumulative_window(keys)),
            "next_date": lead("date").over(date_ordered_window(keys)),
        }
    )
    depth = F.min(drawdown).over(Window.partitionBy(*keys, "episode"))
    is_trough = drawdown <= col("depth") + DRAWDOWN_TOLERANCE
    return (
        episode_rows.where(in_drawdown)
        .withColumn("depth", depth)
        .groupBy(*keys, "episode")
        .agg(
            F.min("date").alias("start_date"),
            F.min(when(is_trough, col("date"))).alias("trough_date"),
            max_by("next_date", "date").alias("recovery_date"),
            count("*").alias("periods"),
            F.min("depth").alias("depth"),
        )
        .drop("episode")
    )


def update_current_risk(current_risk: DataFrame, new_returns: DataFrame) -> DataFrame:
    """Incrementally update each series' latest equity, peak, drawdown and maximum drawdown.

    ``current_risk`` follows ``CURRENT_RISK_SCHEMA``; each row summarizes a series to ``last_date``.
    """
    keys = SERIES_KEY
    new_rows = fill_missing_returns(new_returns).withColumns(
        {"factor": 1 + col("daily_return"), "periods": lit(1)}
    )
    previous_state = current_risk.withColumnsRenamed(
        {"last_date": "date", "equity": "factor"}
    )
    peak = F.max(greatest("equity", "peak_equity")).over(cumulative_window(keys))
    return (
        new_rows.unionByName(previous_state, allowMissingColumns=True)
        .withColumn("equity", product("factor").over(cumulative_window(keys)))
        .withColumn("peak_equity", peak)
        .withColumn("drawdown", performance.drawdown(col("equity"), col("peak_equity")))
        .groupBy(*keys)
        .agg(
            F.sum("periods").alias("periods"),
            F.max("date").alias("last_date"),
            max_by("equity", "date").alias("equity"),
            F.max("peak_equity").alias("peak_equity"),
            max_by("drawdown", "date").alias("drawdown"),
            F.min(least("drawdown", "max_drawdown")).alias("max_drawdown"),
        )
    )
