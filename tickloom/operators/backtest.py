"""The long-or-cash backtest: from predictions to positions, daily portfolios and a report.

``keys`` are the columns that identify a backtest, so one job can run any number of them. Row-level
work is partitioned by ticker; only a backtest's daily averages are processed in a single task.
"""

import math
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    covar_samp,
    greatest,
    inline,
    isnotnull,
    isnull,
    lag,
    least,
    lit,
    stddev_samp,
    struct,
    try_divide,
    var_samp,
    when,
)

from tickloom.functions import classification, performance
from tickloom.functions.casts import as_date, as_number
from tickloom.functions.classification import (
    CONFUSION_COLUMNS,
    confusion_counts,
    positive_class_value,
)
from tickloom.functions.numeric import finite, indicator
from tickloom.functions.performance import date_ordered_window, cumulative_window
from tickloom.operators.ordered import repartition_if_small, greatest_per_key
from tickloom.operators.risk import summary_aggregates, with_equity
from tickloom.schemas import REQUIRED_PREDICTION_COLUMNS, RUN_KEY, require_columns
from tickloom.settings import BacktestSettings
from tickloom.sources.scratch import materialize

MODEL_STRATEGY = "model_long_cash"
BUY_HOLD_STRATEGY = "equal_weight_buy_hold"

_STRATEGY_PREFIXES = {MODEL_STRATEGY: "strategy", BUY_HOLD_STRATEGY: "buy_hold"}
_REQUIRED_COLUMNS = ("date", "ticker", "future_return", "prediction")

# Deduplication keeps the prediction that ranks highest on these columns per ticker and date.
_DEDUP_ORDER = ("prediction", "future_return", "label", "probability_up")

# A standard deviation below this is floating-point noise, and dividing by it would be meaningless.
_EPSILON = 1e-12


def clean_predictions(
    predictions: DataFrame, keys: Sequence[str] = RUN_KEY, by_ticker: bool = False
) -> DataFrame:
    """Return one valid prediction per key, ticker and date, clipped to a position in [0, 1].

    ``by_ticker`` counts each ticker's rows first. Unless a ticker is too large for a single task,
    cleaning and ``positions`` then share one shuffle and one sort.
    """
    require_columns(predictions, REQUIRED_PREDICTION_COLUMNS, "predictions")
    probability = (
        positive_class_value("probability")
        if "probability" in predictions.columns
        else lit(None)
    )
    # Unlike the null check after casting below, these filters are pushed down to the scan.
    typed = predictions.where(
        reduce(operator.and_, map(isnotnull, _REQUIRED_COLUMNS))
    ).select(
        *keys,
        "ticker",
        as_date(predictions, "date").alias("date"),
        *(as_number(predictions, name).alias(name) for name in _DEDUP_ORDER[:3]),
        finite(probability.cast("double")).alias("probability_up"),
    )
    # Drop nulls first: clipping would turn a null prediction into a position.
    clipped = typed.dropna(subset=_REQUIRED_COLUMNS).withColumn(
        "prediction", least(greatest(lit(0.0), "prediction"), lit(1.0))
    )
    dedup_key = ("date", "ticker", *keys)
    if by_ticker:
        clipped = repartition_if_small(clipped, (*keys, "ticker"))
        dedup_key = (*keys, "ticker", "date")
    return greatest_per_key(clipped, dedup_key, _DEDUP_ORDER).select(
        *keys,
        "ticker",
        "date",
        "future_return",
        "label",
        "prediction",
        "probability_up",
    )


def positions(
    predictions: DataFrame,
    keys: Sequence[str] = RUN_KEY,
    transaction_cost: float = BacktestSettings.transaction_cost,
) -> DataFrame:
    """Add trade size, transaction cost and returns to cleaned predictions.

    Each ticker starts in cash, and its final position is not liquidated.
    """
    previous_position = lag("prediction").over(date_ordered_window([*keys, "ticker"]))
    positions_df = predictions.withColumn(
        "previous_position", previous_position
    ).withColumns(
        {
            "is_first_row": isnull("previous_position"),
            "previous_position": coalesce("previous_position", lit(0.0)),
        }
    )
    trade_size = F.abs(col("prediction") - col("previous_position"))
    gross_return = col("prediction") * col("future_return")
    return positions_df.withColumns(
        {
            "trade_size": trade_size,
            "transaction_cost": trade_size * transaction_cost,
            "gross_return": gross_return,
            "strategy_return": gross_return - trade_size * transaction_cost,
            "buy_hold_return": col("future_return"),
        }
    )


def build_daily_portfolio(
    positions_df: DataFrame, keys: Sequence[str] = RUN_KEY
) -> DataFrame:
    """Aggregate the available tickers into an equal-weight portfolio per key and date.

    Each row also includes daily counts, so reporting needs no second pass over positions.
    """
    return positions_df.groupBy(*keys, "date").agg(
        avg("strategy_return").alias("strategy_return"),
        avg("buy_hold_return").alias("buy_hold_return"),
        avg("prediction").alias("mean_position"),
        F.sum("trade_size").alias("trades"),
        avg("gross_return").alias("gross_return"),
        avg("trade_size").alias("turnover"),
        count("*").alias("prediction_rows"),
        count_if("is_first_row").alias("new_tickers"),
        *confusion_counts(indicator(col("prediction") == 1)),
    )


def compound_returns(daily: DataFrame, keys: Sequence[str] = RUN_KEY) -> DataFrame:
    """Add equity and drawdown columns for the strategy and buy-and-hold, if missing."""
    for prefix in _STRATEGY_PREFIXES.values():
        if f"{prefix}_drawdown" not in daily.columns:
            daily = with_equity(daily, keys, prefix)
    return daily


def build_equity_curves(daily: DataFrame, keys: Sequence[str] = RUN_KEY) -> DataFrame:
    """Return the daily portfolio with equity curves for the strategy and buy-and-hold."""
    return compound_returns(daily, keys).select(
        *keys,
        "date",
        "strategy_return",
        "buy_hold_return",
        "mean_position",
        "trades",
        "strategy_equity",
        "buy_hold_equity",
    )


def build_backtest_report(
    daily: DataFrame,
    keys: Sequence[str] = RUN_KEY,
    settings: BacktestSettings = BacktestSettings(),
) -> DataFrame:
    """Return two rows of metrics per key: one for the strategy and one for buy-and-hold.

    With no keys, empty input produces zero-valued metrics.
    """
    daily = compound_returns(daily, keys)
    metric_structs = (
        struct(lit(name).alias("strategy"), *summary_aggregates(prefix, settings))
        for name, prefix in _STRATEGY_PREFIXES.items()
    )
    count_columns = (*CONFUSION_COLUMNS, "new_tickers", "prediction_rows")
    totals = daily.groupBy(*keys).agg(
        array(*metric_structs).alias("measures"),
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in count_columns),
    )
    return totals.select(
        *keys,
        inline("measures"),
        classification.accuracy().alias("accuracy"),
        classification.positive_f1().alias("f1"),
        lit(float(settings.transaction_cost)).alias("transaction_cost"),
        col("new_tickers").alias("tickers"),
        "prediction_rows",
    )


def active_performance(
    daily: DataFrame,
    keys: Sequence[str] = RUN_KEY,
    periods_per_year: int = BacktestSettings.periods_per_year,
) -> DataFrame:
    """Compute beta, alpha, tracking error and information ratio against buy-and-hold."""
    strategy = col("strategy_return")
    market = col("buy_hold_return")
    beta = when(
        stddev_samp(market) >= _EPSILON,
        try_divide(covar_samp(strategy, market), var_samp(market)),
    )
    active_return = periods_per_year * avg(strategy - market)
    tracking_error = math.sqrt(periods_per_year) * stddev_samp(strategy - market)
    info_ratio = when(
        tracking_error >= _EPSILON, try_divide(active_return, tracking_error)
    )
    return daily.groupBy(*keys).agg(
        count("*").alias("periods"),
        beta.alias("beta"),
        (periods_per_year * (avg(strategy) - beta * avg(market))).alias("alpha"),
        active_return.alias("active_return"),
        tracking_error.alias("tracking_error"),
        info_ratio.alias("information_ratio"),
    )


def ticker_backtests(
    positions_df: DataFrame,
    keys: Sequence[str] = RUN_KEY,
    settings: BacktestSettings = BacktestSettings(),
) -> DataFrame:
    """Backtest each ticker and compute its ``contribution`` to the portfolio's summed returns."""
    columns = (
        "strategy_return",
        "strategy_drawdown",
        "buy_hold_return",
        "trade_size",
        "prediction",
    )
    compounded = with_equity(positions_df, [*keys, "ticker"], "strategy")
    rows = materialize(
        compounded.select(*keys, "ticker", "date", *columns), "positions"
    )
    ticker_counts = rows.groupBy(*keys, "date").agg(count("*").alias("tickers"))
    # Materialize the counts: Spark can split a large run's skewed date partition when joining
    # to a table, but not when joining to an aggregate.
    rows = rows.join(materialize(ticker_counts, "daily-breadth"), [*keys, "date"])
    returns = col("strategy_return")
    sharpe = performance.sharpe_ratio(
        returns, settings.periods_per_year, settings.risk_free_rate
    )
    return rows.groupBy(*keys, "ticker").agg(
        count("*").alias("periods"),
        performance.cumulative_return(returns).alias("cumulative_return"),
        sharpe.alias("sharpe_ratio"),
        performance.max_drawdown(col("strategy_drawdown")).alias("max_drawdown"),
        performance.cumulative_return(col("buy_hold_return")).alias(
            "buy_hold_cumulative"
        ),
        F.sum("trade_size").alias("trades"),
        avg("prediction").alias("exposure"),
        F.sum(returns / col("tickers")).alias("contribution"),
    )


def round_trip_trades(
    positions_df: DataFrame, keys: Sequence[str] = RUN_KEY
) -> DataFrame:
    """Return one row per continuous holding period of a ticker, from entry to exit."""
    is_held = col("prediction") > 0
    was_held = col("previous_position") > 0
    trade_id = count_if(is_held & ~was_held).over(cumulative_window([*keys, "ticker"]))
    return (
        positions_df.withColumn("trade", trade_id)
        .where(is_held | was_held)
        .groupBy(*keys, "ticker", "trade")
        .agg(
            F.min("date").alias("entry_date"),
            F.max(when(~is_held, col("date"))).alias("exit_date"),
            count_if(is_held).alias("periods"),
            performance.cumulative_return(col("gross_return")).alias("gross_return"),
            F.sum("transaction_cost").alias("cost"),
        )
        .drop("trade")
    )
