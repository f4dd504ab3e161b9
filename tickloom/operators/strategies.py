"""Backtest variants with different costs, thresholds, trend windows and weightings.

Parameter sweeps never duplicate their input. Each setting is carried as a column while the rows
are aggregated to daily means, and only that small result is exploded to one row per setting.
"""

from collections.abc import Mapping, Sequence
from datetime import date
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
)

from tickloom.functions import performance
from tickloom.functions.numeric import indicator
from tickloom.functions.performance import (
    full_series_window,
    preceding_dates_window,
    date_ordered_window,
    cumulative_window,
)
from tickloom.operators.features import trend_signal, with_features
from tickloom.operators.risk import summary_aggregates, with_equity
from tickloom.operators.splits import assign_split
from tickloom.schemas import RUN_KEY
from tickloom.settings import BacktestSettings, FeatureSettings, SplitSettings

# Gross equity must exceed 1 by this much to count as a profit rather than floating-point error.
_PROFIT_MARGIN = 1e-9

# Enough bisection steps to narrow the cost interval to below 1e-18.
_BISECTIONS = 60


def _compute_sweep_metrics(
    daily: DataFrame, keys: Sequence[str], settings: BacktestSettings
) -> DataFrame:
    metrics = (
        with_equity(daily, keys)
        .groupBy(*keys)
        .agg(
            *summary_aggregates("daily", settings),
            F.sum("trades").alias("trades"),
            (F.sum("invested") / F.sum("prediction_rows")).alias("exposure"),
        )
    )
    return metrics.select(
        *keys,
        "periods",
        "cumulative_return",
        "sharpe_ratio",
        "max_drawdown",
        "trades",
        "exposure",
    )


def backtest_rules(
    df: DataFrame,
    keys: Sequence[str],
    param_names: Sequence[str],
    rules: Mapping[tuple, Column],
    settings: BacktestSettings = BacktestSettings(),
) -> DataFrame:
    """Backtest multiple position rules over rows with ``ticker``, ``date`` and ``future_return``.

    ``rules`` maps each tuple of values for ``param_names`` to its position expression.
    """
    ticker_window = date_ordered_window([*keys, "ticker"])
    position_cols = [f"position_{index}" for index in range(len(rules))]
    positions = df.withColumns(dict(zip(position_cols, rules.values()))).withColumns(
        {
            f"previous_{name}": lag(name, 1, 0.0).over(ticker_window)
            for name in position_cols
        }
    )

    def aggregate_rule(param_values: tuple, position_col: str) -> Column:
        position = col(position_col)
        trade = F.abs(position - col(f"previous_{position_col}"))
        net_return = position * col("future_return") - trade * settings.transaction_cost
        return struct(
            *(
                lit(value).alias(parameter)
                for parameter, value in zip(param_names, param_values)
            ),
            avg(net_return).alias("daily_return"),
            F.sum(trade).alias("trades"),
            F.sum(position).alias("invested"),
        )

    aggregated = positions.groupBy(*keys, "date").agg(
        count("*").alias("prediction_rows"),
        array(*map(aggregate_rule, rules, position_cols)).alias("rules"),
    )
    daily = aggregated.select(*keys, "date", "prediction_rows", inline("rules"))
    return _compute_sweep_metrics(daily, [*keys, *param_names], settings)


def cost_sweep(
    daily: DataFrame,
    basis_points: Sequence[int] = (0, 5, 10, 25, 50),
    keys: Sequence[str] = RUN_KEY,
    settings: BacktestSettings = BacktestSettings(),
) -> DataFrame:
    """Compute a daily portfolio's performance metrics at each transaction cost."""
    cost = col("cost_bps") / 10_000
    net_returns = daily.withColumn(
        "cost_bps", explode(lit(list(basis_points)))
    ).withColumns(
        {
            "daily_return": col("gross_return") - cost * col("turnover"),
            "invested": col("mean_position") * col("prediction_rows"),
        }
    )
    return _compute_sweep_metrics(net_returns, [*keys, "cost_bps"], settings).drop(
        "exposure"
    )


def threshold_sweep(
    tradable: DataFrame,
    percents: Sequence[int] = (45, 50, 55, 60),
    keys: Sequence[str] = RUN_KEY,
    settings: BacktestSettings = BacktestSettings(),
) -> DataFrame:
    """Backtest going long only where ``probability_up`` exceeds each threshold."""
    rules = {
        (percent,): indicator(col("probability_up") > percent / 100)
        for percent in percents
    }
    scored = tradable.where(isnotnull("probability_up"))
    return backtest_rules(scored, keys, ["threshold_percent"], rules, settings)


def trend_window_grid(
    bars: DataFrame,
    fast_windows: Sequence[int] = (5, 10),
    slow_windows: Sequence[int] = (20, 50, 100),
    train_end: date = SplitSettings.train_end,
    settings: BacktestSettings = BacktestSettings(),
) -> DataFrame:
    """Backtest the trend rule for every window pair, with a train/test split at ``train_end``."""
    window_sizes = tuple(sorted({*fast_windows, *slow_windows}))
    features = (
        with_features(bars, FeatureSettings(moving_averages=window_sizes))
        .where(isnotnull("future_return"))
        .withColumn("side", assign_split(train_end))
    )
    rules = {pair: trend_signal(*pair) for pair in product(fast_windows, slow_windows)}
    metrics = backtest_rules(
        features, ["side"], ["fast", "slow"], rules, settings
    ).drop("exposure")
    return metrics.select("fast", "slow", *metrics.drop("fast", "slow").columns)


def break_even_cost(daily: DataFrame, keys: Sequence[str] = RUN_KEY) -> DataFrame:
    """Find the transaction cost at which final equity equals the starting capital, per key.

    Final equity is non-increasing in cost, so each backtest is solved by bisection on daily means.
    """

    def compute_final_equity(cost: Column | float) -> Column:
        def compound(equity: Column, day: Column) -> Column:
            return equity * greatest(
                lit(0.0), 1 + day["gross_return"] - cost * day["turnover"]
            )

        return aggregate("days", lit(1.0), compound)

    def bisect_cost(cost: Column, step: Column) -> Column:
        midpoint = cost + F.pow(0.5, step)
        return when(compute_final_equity(midpoint) >= 1, midpoint).otherwise(cost)

    steps = sequence(lit(1), lit(_BISECTIONS))
    status = (
        when(col("gross_equity") <= 1 + _PROFIT_MARGIN, "unprofitable")
        .when(compute_final_equity(1.0) > 1, "always_profitable")
        .otherwise("solved")
    )
    solution = aggregate(steps, lit(0.0), bisect_cost)
    days = sort_array(collect_list(struct("date", "gross_return", "turnover")))
    return (
        daily.groupBy(*keys)
        .agg(days.alias("days"))
        .withColumn("gross_equity", compute_final_equity(0.0))
        .withColumn("status", status)
        .withColumn("break_even_cost", when(col("status") == "solved", solution))
        .select(*keys, "status", "gross_equity", "break_even_cost")
    )


def top_k_portfolio(
    tradable: DataFrame,
    size: int = 3,
    keys: Sequence[str] = RUN_KEY,
    transaction_cost: float = BacktestSettings.transaction_cost,
) -> DataFrame:
    """Equal-weight each day's top ``size`` tickers by ``probability_up``, net of turnover costs."""
    # Spark also applies the rank limit before the shuffle, so no task gets all tickers of a day.
    ranking = Window.partitionBy("date", *keys).orderBy(
        desc("probability_up"), "ticker"
    )
    ranked_holdings = sort_array(collect_list(struct("place", "ticker")))
    daily = (
        tradable.where(isnotnull("probability_up"))
        .withColumn("place", row_number().over(ranking))
        .where(col("place") <= size)
        .groupBy(*keys, "date")
        .agg(
            ranked_holdings["ticker"].alias("holdings"),
            avg("future_return").alias("gross_return"),
        )
        .withColumn("previous", lag("holdings").over(date_ordered_window(keys)))
    )
    # Weights sum to 1 on both days, so the non-overlapping weight is sold once and bought once.
    overlap_count = F.size(array_intersect("holdings", "previous"))
    overlap_weight = overlap_count / greatest(F.size("holdings"), F.size("previous"))
    turnover = when(isnull("previous"), 1.0).otherwise(2 * (1 - overlap_weight))
    net_return = col("gross_return") - transaction_cost * turnover
    return (
        daily.withColumns({"turnover": turnover, "portfolio_return": net_return})
        .withColumn("equity", performance.equity(col("portfolio_return"), keys))
        .drop("previous", "gross_return")
    )


def unrebalanced_buy_hold(
    tradable: DataFrame, keys: Sequence[str] = RUN_KEY
) -> DataFrame:
    """Compute equity curves for buy-and-hold and daily rebalanced portfolios of all tickers.

    Each row contributes only its ticker's gain for that day, so missing dates need no gap filling.
    """
    returns = col("future_return")
    daily = (
        tradable.withColumn(
            "stake",
            F.product(1 + returns).over(preceding_dates_window([*keys, "ticker"])),
        )
        .groupBy(*keys, "date")
        .agg(
            F.sum(coalesce("stake", lit(1.0)) * returns).alias("gain"),
            count_if(isnull("stake")).alias("new_tickers"),
            avg(returns).alias("mean_return"),
        )
    )
    ticker_count = F.sum("new_tickers").over(full_series_window(keys))
    mean_gain = F.sum("gain").over(cumulative_window(keys)) / ticker_count
    return daily.select(
        *keys,
        "date",
        (1 + mean_gain).alias("held_equity"),
        performance.equity(col("mean_return"), keys).alias("rebalanced_equity"),
    )
