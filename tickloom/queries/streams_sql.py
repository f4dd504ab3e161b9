"""DuckDB SQL for the expected streaming output tables after all input has been processed."""

from tickloom.queries.features_sql import indicators_sql
from tickloom.queries.prices_sql import (
    BARS_WITH_SOURCE_FILE,
    MERGE_PRICE_UPDATES,
    LATEST_UPDATES,
    VALID_UPDATES,
)
from tickloom.queries.risk_sql import PORTFOLIO_EQUITY

STREAM_LATEST_BARS = LATEST_UPDATES

STREAM_PRICE_FILES = BARS_WITH_SOURCE_FILE

STREAM_TREND_SIGNALS = f"""
SELECT ticker, date, close, daily_return, ma5, ma20, rolling_volatility_20, baseline_prediction
FROM ({indicators_sql(MERGE_PRICE_UPDATES)})
WHERE label_date IS NULL AND ticker IN (SELECT ticker FROM ({VALID_UPDATES}))
"""

STREAM_FEED_ACTIVITY = """
SELECT date_trunc('hour', fetched) AT TIME ZONE 'UTC' AS window_start, count(*) AS updates,
    count(*) FILTER (NOT usable) AS rejected,
    count(*) FILTER (usable AND date < fetched::DATE) AS late,
    count(DISTINCT upper(ticker)) FILTER (usable) AS tickers
FROM (
    SELECT DISTINCT ON (update_id) *, fetched_at AT TIME ZONE 'UTC' AS fetched,
        date IS NOT NULL AND ticker IS NOT NULL AND coalesce(isfinite(close), false) AS usable
    FROM price_updates
) GROUP BY ALL
"""

STREAM_PREDICTION_QUALITY = """
SELECT run_id, model, date_trunc('month', date)::DATE AS month_start,
    count(*) FILTER (prediction >= 1 AND label = 1) AS tp,
    count(*) FILTER (prediction >= 1 AND label = 0) AS fp,
    count(*) FILTER (prediction < 1 AND label = 1) AS fn,
    count(*) FILTER (prediction < 1 AND label = 0) AS tn,
    (tp + tn) / count(*) AS accuracy, coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM predictions WHERE date IS NOT NULL AND label IN (0, 1) AND isfinite(prediction)
GROUP BY run_id, model, month_start
"""

STREAM_PORTFOLIO_RISK = f"""
SELECT series_id, strategy, count(*) AS periods, max(date) AS last_date,
    arg_max(equity, date) AS equity, arg_max(peak, date) AS peak_equity,
    arg_max(drawdown, date) AS drawdown, min(drawdown) AS max_drawdown
FROM ({PORTFOLIO_EQUITY}) GROUP BY series_id, strategy
"""
