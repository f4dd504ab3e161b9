"""DuckDB SQL equivalents of the feature queries."""

from tickloom.queries.prices_sql import (
    CLEAN_PRICES,
    LOAD_PRICE_FILES,
    MERGE_PRICE_UPDATES,
    VALID_UPDATES,
)
from tickloom.schemas import BAR_COLUMNS

_NAMES = (
    "daily_return ma5 ma10 ma20 rolling_volatility_20 volume_change "
    "return_lag_1 return_lag_2 return_lag_3 return_lag_5"
).split()
_FEATURES = ", ".join(_NAMES)
_COMPLETE = " AND ".join(f"{name} IS NOT NULL" for name in _NAMES)
_HISTORY = "WINDOW w AS (PARTITION BY ticker ORDER BY date)"


def _daily_changes_sql(bars: str) -> str:
    return f"""
    SELECT *, close / nullif(lag(close) OVER w, 0) - 1 AS daily_return,
        CASE WHEN lag(volume) OVER w > 0 THEN volume / lag(volume) OVER w - 1 END AS volume_change
    FROM ({bars}) {_HISTORY}
    """


def indicators_sql(bars: str) -> str:
    """Return SQL that adds the default features, label and trend signal to each bar."""
    return f"""
    SELECT *, if(future_return > 0, 1, 0)::DOUBLE AS label,
        if(ma5 - ma20 > 1e-9, 1, 0)::DOUBLE AS baseline_prediction
    FROM (
        SELECT *, lead(close) OVER w / nullif(close, 0) - 1 AS future_return,
            lead(date) OVER w AS label_date,
            avg(close) OVER (w ROWS 4 PRECEDING) AS ma5,
            avg(close) OVER (w ROWS 9 PRECEDING) AS ma10,
            avg(close) OVER (w ROWS 19 PRECEDING) AS ma20,
            stddev_samp(daily_return) OVER (w ROWS 19 PRECEDING) AS rolling_volatility_20,
            count(daily_return) OVER (w ROWS 19 PRECEDING) AS known_returns,
            lag(daily_return, 1) OVER w AS return_lag_1,
            lag(daily_return, 2) OVER w AS return_lag_2,
            lag(daily_return, 3) OVER w AS return_lag_3,
            lag(daily_return, 5) OVER w AS return_lag_5
        FROM ({_daily_changes_sql(bars)}) {_HISTORY}
    )
    """


def _feature_table_sql(bars: str, condition: str = "true") -> str:
    return f"""
    SELECT {", ".join(BAR_COLUMNS)}, future_return, label, baseline_prediction, {_FEATURES}
    FROM ({indicators_sql(bars)}) WHERE {_COMPLETE} AND {condition}
    """


def features_as_of_sql(as_of: str) -> str:
    """Return SQL for the point-in-time feature table as of a UTC timestamp."""
    return _feature_table_sql(f"""
    FROM (
        FROM ({VALID_UPDATES}) WHERE epoch_us(fetched_at) <= epoch_us(TIMESTAMP '{as_of}')
        UNION ALL BY NAME FROM ({CLEAN_PRICES})
    )
    QUALIFY row_number()
        OVER (PARTITION BY ticker, date ORDER BY fetched_at DESC, update_id DESC) = 1
    """)


FEATURES_AS_OF = features_as_of_sql("2025-01-31 21:06:00")
BUILD_FEATURES = _feature_table_sql(CLEAN_PRICES)
BUILD_FEATURES_FROM_CSV = _feature_table_sql(LOAD_PRICE_FILES)
REFRESH_FEATURES = _feature_table_sql(MERGE_PRICE_UPDATES)
FULL_WINDOW_FEATURES = _feature_table_sql(CLEAN_PRICES, "known_returns = 20")

CUSTOM_WINDOW_FEATURES = f"""
SELECT *, (future_return > 0)::DOUBLE AS label, (ma50 - ma200 > 1e-9)::DOUBLE AS trend_signal
FROM (
    SELECT date, ticker, close, daily_return, volume_change,
        avg(close) OVER (w ROWS 49 PRECEDING) AS ma50,
        avg(close) OVER (w ROWS 199 PRECEDING) AS ma200,
        stddev_samp(daily_return) OVER (w ROWS 59 PRECEDING) AS rolling_volatility_60,
        lag(daily_return, 1) OVER w AS return_lag_1,
        lag(daily_return, 10) OVER w AS return_lag_10,
        lead(close, 5) OVER w / nullif(close, 0) - 1 AS future_return
    FROM ({_daily_changes_sql(CLEAN_PRICES)}) {_HISTORY}
)
"""

_FRACTION_CUT = """
SELECT days[1 + greatest(1, least(len(days) - 2, floor(0.8::DOUBLE * len(days))::BIGINT))]
FROM (SELECT list(DISTINCT date ORDER BY date) AS days FROM features)
"""

FEATURES_WITH_SIDES = f"""
WITH features AS (SELECT * FROM ({indicators_sql(CLEAN_PRICES)}) WHERE {_COMPLETE}), cut AS (
    SELECT if(bool_or(date <= '2024-01-01') AND bool_or(date > '2024-01-01'),
        DATE '2024-01-01', ({_FRACTION_CUT})) AS split_date
    FROM features
)
SELECT *, if(date <= split_date, 'train', 'test') AS side
FROM (SELECT *, (SELECT split_date FROM cut) AS split_date FROM features)
"""

TIME_SPLIT = (
    f"SELECT date, ticker, label, side, split_date FROM ({FEATURES_WITH_SIDES})"
)

FRACTION_SPLIT = f"""
WITH features AS ({BUILD_FEATURES})
SELECT if(date <= split_date, 'train', 'test') AS side, split_date,
    min(date) AS first_date, max(date) AS last_date, count(DISTINCT date) AS dates,
    count(DISTINCT ticker) AS tickers, count(*) AS row_count, avg(label) AS up_share
FROM (SELECT *, ({_FRACTION_CUT}) AS split_date FROM features) GROUP BY ALL
"""

PURGED_SPLIT = f"""
SELECT date, ticker, label_date, future_return, (future_return > 0)::DOUBLE AS label,
    CASE WHEN future_return IS NULL THEN 'unlabelled' WHEN date > split_date THEN 'test'
        WHEN label_date > split_date THEN 'purged' ELSE 'train' END AS side
FROM ({FEATURES_WITH_SIDES})
"""

_SCALED = ", ".join(
    f"coalesce({name} / nullif(stddev_samp({name}) FILTER (side = 'train') OVER (), 0), 0)"
    for name in _NAMES
)

SCALED_FEATURE_VECTORS = f"""
SELECT date, ticker, side, label, [{_SCALED}] AS features FROM ({FEATURES_WITH_SIDES})
"""

FEATURE_DRIFT = f"""
WITH long AS (
    SELECT feature, value, side = 'train' AS train, side = 'test' AS test
    FROM ({FEATURES_WITH_SIDES}) UNPIVOT (value FOR feature IN ({_FEATURES}))
), gaps AS (
    SELECT *, count(*) FILTER (train) OVER up_to / count(*) FILTER (train) OVER whole
        - count(*) FILTER (test) OVER up_to / count(*) FILTER (test) OVER whole AS gap
    FROM long
    WINDOW whole AS (PARTITION BY feature), up_to AS (PARTITION BY feature ORDER BY round(value, 8))
)
SELECT feature, count(*) FILTER (train) AS train_rows, count(*) FILTER (test) AS test_rows,
    avg(value) FILTER (train) AS train_mean, avg(value) FILTER (test) AS test_mean,
    stddev_samp(value) FILTER (train) AS train_sd, stddev_samp(value) FILTER (test) AS test_sd,
    max(abs(gap)) AS ks_distance
FROM gaps GROUP BY feature
"""

FEATURE_RANK_SIGNAL = f"""
WITH long AS (
    SELECT date, feature, round(value, 8) AS x, round(future_return, 8) AS y
    FROM ({BUILD_FEATURES}) UNPIVOT (value FOR feature IN ({_FEATURES}))
    WHERE future_return IS NOT NULL
), ranks AS (
    SELECT date, feature,
        rank() OVER (PARTITION BY date, feature ORDER BY x)
            + (count(*) OVER (PARTITION BY date, feature, x) - 1) / 2 AS x_rank,
        rank() OVER (PARTITION BY date, feature ORDER BY y)
            + (count(*) OVER (PARTITION BY date, feature, y) - 1) / 2 AS y_rank
    FROM long
)
SELECT date, feature, count(*) AS tickers,
    CASE WHEN min(x_rank) < max(x_rank) AND min(y_rank) < max(y_rank)
        THEN corr(x_rank, y_rank) END AS rank_correlation
FROM ranks GROUP BY date, feature
"""
