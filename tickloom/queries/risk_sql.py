"""DuckDB SQL equivalents of the risk queries."""

from tickloom.queries.inputs_sql import finite_or_null_sql

_DISTINCT_RETURNS = f"""
SELECT DISTINCT series_id, strategy, date, {finite_or_null_sql("daily_return")} AS r FROM portfolio_returns
"""
_ZERO_FILLED_RETURNS = (
    f"SELECT * REPLACE (coalesce(r, 0) AS r) FROM ({_DISTINCT_RETURNS})"
)


def equity_curve_sql(returns_sql: str, keys: str) -> str:
    """Return SQL that adds equity, running peak and drawdown to returns ``r`` by ``date``."""
    return f"""
    SELECT *, max(equity) OVER (PARTITION BY {keys} ORDER BY date) AS peak,
        if(peak = 0, 0, equity / peak - 1) AS drawdown
    FROM (
        SELECT *, product(1 + r) OVER (PARTITION BY {keys} ORDER BY date) AS equity FROM ({returns_sql})
    )
    """


def return_metrics_sql(returns_sql: str, keys: str) -> str:
    """Return SQL that computes standard return and risk metrics from returns ``r`` by ``date``."""
    return f"""
    SELECT {keys}, periods, final - 1 AS cumulative_return,
        CASE WHEN final >= 0 THEN pow(final, 252 / periods) - 1 END AS annualized_return,
        if(daily_volatility = 0, 0, sqrt(252) * mean_daily_return / daily_volatility)
            AS sharpe_ratio,
        max_drawdown, win_rate, mean_daily_return, daily_volatility
    FROM (
        SELECT {keys}, count(*) AS periods, arg_max(equity, date) AS final,
            min(drawdown) AS max_drawdown, avg((r > 0)::INT) AS win_rate,
            avg(r) AS mean_daily_return,
            if(min(r) = max(r), 0, stddev_samp(r)) AS daily_volatility
        FROM ({equity_curve_sql(returns_sql, keys)}) GROUP BY {keys}
    )
    """


PORTFOLIO_EQUITY = equity_curve_sql(_ZERO_FILLED_RETURNS, "series_id, strategy")

RETURN_SUMMARY = return_metrics_sql(_ZERO_FILLED_RETURNS, "series_id, strategy")

OBSERVED_RETURN_RATIOS = f"""
SELECT series_id, strategy, risk_free_percent, count(*) AS periods, count(r) AS observed_periods,
    if(min(r) < max(r), sqrt(252) * avg(excess) / stddev_samp(excess), 0) AS sharpe_ratio,
    coalesce(avg((r > 0)::INT), 0) AS win_rate
FROM (
    SELECT *, r - risk_free_percent / 100 / 252 AS excess
    FROM (SELECT *, unnest([0, 4]) AS risk_free_percent FROM ({_DISTINCT_RETURNS}))
) GROUP BY series_id, strategy, risk_free_percent
"""

MONTHLY_RETURNS = f"""
SELECT series_id, strategy, date_trunc('month', date)::DATE AS month_start, count(*) AS periods,
    product(1 + r) - 1 AS month_return, arg_max(this_year, date) - 1 AS year_to_date_return
FROM (
    SELECT *, product(1 + r) OVER (PARTITION BY series_id, strategy, year(date) ORDER BY date)
        AS this_year
    FROM ({_ZERO_FILLED_RETURNS})
) GROUP BY series_id, strategy, month_start
"""

ROLLING_RISK = f"""
SELECT series_id, strategy, date, (count(*) OVER w)::INT AS window_periods,
    product(1 + r) OVER w - 1 AS window_return,
    if(min(r) OVER w = max(r) OVER w, 0, stddev_samp(r) OVER w) AS volatility,
    if(volatility = 0, 0, sqrt(252) * avg(r) OVER w / volatility) AS sharpe_ratio
FROM ({_ZERO_FILLED_RETURNS}) WINDOW w AS (PARTITION BY series_id, strategy ORDER BY date ROWS 19 PRECEDING)
"""

DRAWDOWN_EPISODES = f"""
WITH days AS (
    SELECT *, min(date) FILTER (drawdown >= -1e-12)
        OVER (PARTITION BY series_id, strategy ORDER BY date DESC) AS recovery_date
    FROM ({PORTFOLIO_EQUITY})
), below AS (
    SELECT *, min(drawdown) OVER (PARTITION BY series_id, strategy, recovery_date) AS depth
    FROM days WHERE drawdown < -1e-12
)
SELECT series_id, strategy, min(date) AS start_date,
    min(date) FILTER (drawdown <= depth + 1e-12) AS trough_date,
    recovery_date, count(*) AS periods, depth
FROM below GROUP BY series_id, strategy, recovery_date, depth
"""
