"""DuckDB SQL reference implementations of the backtest queries."""

from tickloom.queries.inputs_sql import finite_or_null_sql
from tickloom.queries.prices_sql import CLEAN_PRICES
from tickloom.queries.risk_sql import return_metrics_sql
from tickloom.queries.training_sql import TRAIN_BASELINE

_RUN_KEYS = "run_id, model"
_SWEEP_METRICS = "periods, cumulative_return, sharpe_ratio, max_drawdown"

CLEAN_PREDICTIONS = f"""
SELECT * FROM (
    SELECT run_id, model, ticker, date, future_return, {finite_or_null_sql("label")} AS label,
        least(greatest(prediction, 0), 1) AS prediction,
        {finite_or_null_sql("probability[2]")} AS probability_up
    FROM predictions AS saved
    WHERE date IS NOT NULL AND ticker IS NOT NULL
        AND isfinite(future_return) AND isfinite(saved.prediction)
)
QUALIFY row_number() OVER (PARTITION BY run_id, model, ticker, date
    ORDER BY prediction DESC, future_return DESC, label DESC, probability_up DESC) = 1
"""


def _build_trades_sql(source_sql: str, keys: str, cost: str = "0.001::DOUBLE") -> str:
    return f"""
    SELECT *, abs(prediction - previous_position) AS trade_size,
        {cost} * trade_size AS transaction_cost,
        prediction * future_return - transaction_cost AS strategy_return,
        future_return AS buy_hold_return
    FROM (
        SELECT *, lag(prediction, 1, 0) OVER (PARTITION BY {keys}, ticker ORDER BY date)
            AS previous_position
        FROM ({source_sql})
    )
    """


def _build_report_sql(source_sql: str, keys: str) -> str:
    daily_sql = f"""
    SELECT {keys}, date, 'model_long_cash' AS strategy, avg(strategy_return) AS r
    FROM traded GROUP BY ALL
    UNION ALL
    SELECT {keys}, date, 'equal_weight_buy_hold', avg(buy_hold_return) FROM traded GROUP BY ALL
    """
    return f"""
    WITH traded AS ({_build_trades_sql(source_sql, keys)})
    SELECT * FROM ({return_metrics_sql(daily_sql, f"{keys}, strategy")}) JOIN (
        SELECT {keys},
            coalesce(avg((trunc(prediction) = label)::INT) FILTER (label IN (0, 1)), 0) AS accuracy,
            coalesce(2 * count(*) FILTER (prediction = 1 AND label = 1)
                / nullif(sum(trunc(prediction) + label) FILTER (label IN (0, 1)), 0), 0) AS f1,
            0.001::DOUBLE AS transaction_cost,
            count(DISTINCT ticker) AS tickers, count(*) AS prediction_rows
        FROM traded GROUP BY {keys}
    ) USING ({keys})
    """


def _build_sweep_sql(source_sql: str, keys: str, cost: str = "0.001::DOUBLE") -> str:
    daily_sql = (
        f"SELECT {keys}, date, avg(strategy_return) AS r FROM traded GROUP BY ALL"
    )
    return f"""
    WITH traded AS ({_build_trades_sql(source_sql, keys, cost)})
    SELECT {keys}, {_SWEEP_METRICS}, trades, exposure FROM ({return_metrics_sql(daily_sql, keys)}) JOIN (
        SELECT {keys}, sum(trade_size) AS trades, avg(prediction) AS exposure
        FROM traded GROUP BY ALL
    ) USING ({keys})
    """


BACKTEST_POSITIONS = f"""
SELECT * EXCLUDE (future_return, label, probability_up) FROM ({_build_trades_sql(CLEAN_PREDICTIONS, _RUN_KEYS)})
"""

EQUITY_CURVES = f"""
SELECT *, product(1 + strategy_return) OVER w AS strategy_equity,
    product(1 + buy_hold_return) OVER w AS buy_hold_equity
FROM (
    SELECT run_id, model, date, avg(strategy_return) AS strategy_return,
        avg(buy_hold_return) AS buy_hold_return, avg(prediction) AS mean_position,
        sum(trade_size) AS trades
    FROM ({BACKTEST_POSITIONS}) GROUP BY run_id, model, date
) WINDOW w AS (PARTITION BY run_id, model ORDER BY date)
"""

BACKTEST_REPORT = _build_report_sql(CLEAN_PREDICTIONS, _RUN_KEYS)

_TREND_PREDICTIONS = (
    f"SELECT *, 1 AS run FROM ({TRAIN_BASELINE}) WHERE future_return IS NOT NULL"
)

TREND_RULE_BACKTEST = (
    f"SELECT * EXCLUDE (run) FROM ({_build_report_sql(_TREND_PREDICTIONS, 'run')})"
)

ACTIVE_PERFORMANCE = f"""
SELECT run_id, model, count(*) AS periods,
    CASE WHEN stddev_samp(b) >= 1e-12 THEN covar_samp(s, b) / var_samp(b) END AS beta,
    252 * (avg(s) - beta * avg(b)) AS alpha,
    252 * avg(s - b) AS active_return,
    sqrt(252) * stddev_samp(s - b) AS tracking_error,
    CASE WHEN tracking_error >= 1e-12 THEN active_return / tracking_error END AS information_ratio
FROM (SELECT run_id, model, strategy_return AS s, buy_hold_return AS b FROM ({EQUITY_CURVES}))
GROUP BY run_id, model
"""

TICKER_BACKTESTS = f"""
WITH held AS (
    SELECT *, strategy_return AS r, count(*) OVER (PARTITION BY run_id, model, date) AS breadth
    FROM ({BACKTEST_POSITIONS})
)
SELECT run_id, model, ticker, {_SWEEP_METRICS}, buy_hold_cumulative, trades, exposure, contribution
FROM ({return_metrics_sql("SELECT * FROM held", "run_id, model, ticker")}) JOIN (
    SELECT run_id, model, ticker, product(1 + buy_hold_return) - 1 AS buy_hold_cumulative,
        sum(trade_size) AS trades, avg(prediction) AS exposure, sum(r / breadth) AS contribution
    FROM held GROUP BY ALL
) USING (run_id, model, ticker)
"""

ROUND_TRIP_TRADES = f"""
SELECT run_id, model, ticker, min(date) AS entry_date, exit_date,
    count(*) FILTER (prediction > 0) AS periods,
    product(1 + prediction * buy_hold_return) FILTER (prediction > 0) - 1 AS gross_return,
    sum(transaction_cost) AS cost
FROM (
    SELECT *, min(date) FILTER (prediction = 0)
        OVER (PARTITION BY run_id, model, ticker ORDER BY date DESC) AS exit_date
    FROM ({BACKTEST_POSITIONS})
) GROUP BY run_id, model, ticker, exit_date HAVING periods > 0
"""

_COST_SWEEP_INPUT = (
    f"SELECT *, unnest([0, 5, 10, 25, 50]) AS cost_bps FROM ({CLEAN_PREDICTIONS})"
)

TRANSACTION_COST_SWEEP = f"""
SELECT * EXCLUDE (exposure)
FROM ({_build_sweep_sql(_COST_SWEEP_INPUT, "run_id, model, cost_bps", "cost_bps / 10000")})
"""

_THRESHOLD_SWEEP_INPUT = f"""
SELECT * REPLACE ((probability_up > threshold_percent / 100)::DOUBLE AS prediction)
FROM (SELECT *, unnest([45, 50, 55, 60]) AS threshold_percent FROM ({CLEAN_PREDICTIONS}))
WHERE probability_up IS NOT NULL
"""

PROBABILITY_THRESHOLD_SWEEP = _build_sweep_sql(
    _THRESHOLD_SWEEP_INPUT, "run_id, model, threshold_percent"
)

_WINDOW_GRID_INPUT = " UNION ALL ".join(f"""
    SELECT {fast} AS fast, {slow} AS slow, if(date <= '2024-01-01', 'train', 'test') AS side,
        ticker, date, lead(close) OVER w / nullif(close, 0) - 1 AS future_return,
        (avg(close) OVER (w ROWS {fast - 1} PRECEDING)
            - avg(close) OVER (w ROWS {slow - 1} PRECEDING) > 1e-9)::DOUBLE AS prediction
    FROM bars WINDOW w AS (PARTITION BY ticker ORDER BY date) QUALIFY future_return IS NOT NULL
    """ for fast in (5, 10) for slow in (20, 50, 100))

TREND_WINDOW_GRID = f"""
WITH bars AS ({CLEAN_PRICES})
SELECT * EXCLUDE (exposure) FROM ({_build_sweep_sql(_WINDOW_GRID_INPUT, "fast, slow, side")})
"""

TOP_K_PORTFOLIO = f"""
WITH picks AS (
    SELECT *, dense_rank() OVER (PARTITION BY run_id, model ORDER BY date) AS day_number,
        row_number() OVER (PARTITION BY run_id, model, date ORDER BY probability_up DESC, ticker)
            AS place
    FROM ({CLEAN_PREDICTIONS}) WHERE probability_up IS NOT NULL QUALIFY place <= 3
), weights AS (
    SELECT run_id, model, day_number, ticker,
        1 / count(*) OVER (PARTITION BY run_id, model, date) AS weight
    FROM picks
), changes AS (
    SELECT run_id, model, day_number, ticker, abs(sum(weight)) AS moved
    FROM (FROM weights UNION ALL SELECT run_id, model, day_number + 1, ticker, -weight FROM weights)
    GROUP BY ALL
), days AS (
    SELECT run_id, model, date, list(ticker ORDER BY place) AS holdings, turnover,
        avg(future_return) - 0.001 * turnover AS portfolio_return
    FROM picks
    JOIN (SELECT run_id, model, day_number, sum(moved) AS turnover FROM changes GROUP BY ALL)
        USING (run_id, model, day_number)
    GROUP BY run_id, model, date, turnover
)
SELECT *, product(1 + portfolio_return) OVER (PARTITION BY run_id, model ORDER BY date) AS equity
FROM days
"""

UNREBALANCED_BUY_HOLD = f"""
WITH grown AS (
    SELECT *, product(1 + future_return) OVER w AS growth
    FROM ({CLEAN_PREDICTIONS}) WINDOW w AS (PARTITION BY run_id, model, ticker ORDER BY date)
), steps AS (
    SELECT *, (growth - lag(growth, 1, 1) OVER (PARTITION BY run_id, model, ticker ORDER BY date))
        / count(DISTINCT ticker) OVER (PARTITION BY run_id, model) AS step
    FROM grown
)
SELECT run_id, model, date, 1 + sum(sum(step)) OVER w AS held_equity,
    product(1 + avg(future_return)) OVER w AS rebalanced_equity
FROM steps GROUP BY run_id, model, date WINDOW w AS (PARTITION BY run_id, model ORDER BY date)
"""
