"""DuckDB SQL equivalents of the price queries."""

from tickloom.queries.inputs_sql import (
    parse_csv_rows_sql,
    finite_or_null_sql,
    parse_date_prefix_sql,
    number,
)
from tickloom.schemas import MEASURES

_MEASURES = ", ".join(MEASURES)
_FINITE_MEASURES = ", ".join(
    f"{finite_or_null_sql(name)} AS {name}" for name in MEASURES
)
_VALID_BAR_CONDITION = "date IS NOT NULL AND ticker IS NOT NULL AND close IS NOT NULL"
_TIEBREAK_ORDER = (
    "volume DESC, close DESC, open DESC, high DESC, low DESC, adj_close DESC"
)

_TYPED_PRICES = f"SELECT date, upper(ticker) AS ticker, {_FINITE_MEASURES} FROM prices"

CLEAN_PRICES = f"""
SELECT * FROM ({_TYPED_PRICES}) WHERE {_VALID_BAR_CONDITION}
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY {_TIEBREAK_ORDER}) = 1
"""

FIRST_N_TICKERS = f"""
SELECT *, (dense_rank() OVER (ORDER BY ticker))::INT AS ticker_rank
FROM ({CLEAN_PRICES}) QUALIFY ticker_rank <= 10
"""

_ADJUSTMENT_FACTORS = f"""
SELECT *, CASE WHEN close > 0 AND adj_close > 0 THEN adj_close / close END AS stated
FROM ({CLEAN_PRICES})
"""

ADJUSTED_PRICES = f"""
WITH bars AS ({_ADJUSTMENT_FACTORS}),
known AS (SELECT ticker, date, stated AS latest FROM bars WHERE stated IS NOT NULL)
SELECT date, ticker, open * adjustment AS open, high * adjustment AS high,
    low * adjustment AS low, close * adjustment AS close, close * adjustment AS adj_close,
    volume * coalesce(product(jump) FILTER (abs(ln(jump)) > ln(1.2)) OVER (
        PARTITION BY ticker ORDER BY date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
    ), 1) AS volume, adjustment
FROM (
    SELECT bars.*, coalesce(latest, earliest, 1) AS adjustment,
        adjustment / lag(adjustment) OVER (PARTITION BY ticker ORDER BY date) AS jump
    FROM bars ASOF LEFT JOIN known USING (ticker, date)
    LEFT JOIN (SELECT ticker, arg_min(latest, date) AS earliest FROM known GROUP BY ALL)
        USING (ticker)
)
"""

UNADJUSTED_SPLITS = f"""
SELECT ticker, date, stated / lag(stated) OVER w AS split_ratio,
    close / lag(close) OVER w - 1 AS daily_return,
    adj_close / lag(adj_close) OVER w - 1 AS adjusted_return
FROM ({_ADJUSTMENT_FACTORS}) WHERE stated IS NOT NULL
WINDOW w AS (PARTITION BY ticker ORDER BY date)
QUALIFY abs(ln(split_ratio)) > ln(1.2)
"""

WEEKLY_BARS = f"""
SELECT monday + 6 AS date, ticker, first(open ORDER BY day) FILTER (open IS NOT NULL) AS open,
    max(high) AS high, min(low) AS low, last(close ORDER BY day) AS close,
    last(adj_close ORDER BY day) FILTER (adj_close IS NOT NULL) AS adj_close,
    sum(volume) AS volume, count(*) AS days
FROM (SELECT * RENAME (date AS day), date - (isodow(date) - 1)::INT AS monday FROM ({CLEAN_PRICES}))
GROUP BY monday, ticker
"""

SELECT_LIQUID_UNIVERSE = f"""
WITH members AS (
    SELECT last_day(date) + 1 AS month_start, ticker, count(*) AS bars,
        median(close * volume) AS traded_value,
        (row_number() OVER (PARTITION BY month_start ORDER BY traded_value DESC, ticker))::INT
            AS place
    FROM ({CLEAN_PRICES}) WHERE ticker <> '' AND close > 0 AND volume >= 0
    GROUP BY month_start, ticker HAVING bars >= 10 QUALIFY place <= 100
)
SELECT now.month_start, now.place, now.ticker, now.bars, now.traded_value,
    old.place IS NULL AS is_new
FROM members now LEFT JOIN members old
    ON old.ticker = now.ticker AND last_day(old.month_start) + 1 = now.month_start
"""

PRICE_QUALITY_REPORT = f"""
WITH raw AS (
    SELECT ticker, count(*) AS raw_rows, count(*) FILTER (NOT ({_VALID_BAR_CONDITION})) AS incomplete_rows
    FROM ({_TYPED_PRICES}) GROUP BY ticker
), bars AS (
    SELECT *, lag(close) OVER (PARTITION BY ticker ORDER BY date) AS previous FROM ({CLEAN_PRICES})
)
SELECT raw.ticker, raw_rows, incomplete_rows,
    raw_rows - incomplete_rows - count(date) AS duplicate_rows,
    count(date) AS bars,
    count(date) FILTER (close <= 0) AS nonpositive_closes,
    count(date) FILTER (high < low) AS inverted_ranges,
    count(date) FILTER (volume IS NULL OR volume <= 0) AS unusable_volumes,
    count(date) FILTER (close = previous) AS stale_closes,
    min(date) AS first_date, max(date) AS last_date
FROM raw LEFT JOIN bars ON raw.ticker = bars.ticker
GROUP BY raw.ticker, raw_rows, incomplete_rows
"""

TRADING_GAPS = f"""
SELECT ticker, date AS last_date, lead(date) OVER w AS resume_date,
    (lead(day_number) OVER w - day_number - 1)::INT AS missing_days,
    lead(close) OVER w / nullif(close, 0) - 1 AS gap_return
FROM (SELECT *, dense_rank() OVER (ORDER BY date) AS day_number FROM ({CLEAN_PRICES}))
WINDOW w AS (PARTITION BY ticker ORDER BY date)
QUALIFY missing_days > 0
"""

_PARSED_FILES = f"""
SELECT *, list_transform(lines[1], lambda name: lower(name)) AS names,
    list_filter(['date', 'ticker', 'open', 'high', 'low', 'close', 'volume'],
        lambda name: NOT list_contains(names, name)) AS absent,
    CASE WHEN content IS NULL THEN 'unreadable' WHEN len(lines) = 0 THEN 'empty'
        WHEN len(absent) > 0 THEN 'missing_columns' ELSE 'ok' END AS status
FROM (SELECT path, content, {parse_csv_rows_sql("content")} AS lines FROM price_files)
"""


def _field_value_sql(name: str) -> str:
    return f"nullif(cells[list_position(names, '{name}')], '')"


_FILE_ROWS = f"""
SELECT * EXCLUDE (names)
    REPLACE (if(list_contains(names, 'adj_close'), adj_close, close) AS adj_close)
FROM (
    SELECT {parse_date_prefix_sql(_field_value_sql("date"))} AS date, upper({_field_value_sql("ticker")}) AS ticker,
        {", ".join(f"{number(_field_value_sql(name))} AS {name}" for name in MEASURES)},
        path AS source_file, names
    FROM (SELECT path, names, unnest(lines[2:]) AS cells FROM ({_PARSED_FILES}) WHERE status = 'ok')
) WHERE {_VALID_BAR_CONDITION}
"""

BARS_WITH_SOURCE_FILE = f"""
SELECT * FROM ({_FILE_ROWS})
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY {_TIEBREAK_ORDER}, source_file) = 1
"""

LOAD_PRICE_FILES = f"SELECT * EXCLUDE (source_file) FROM ({BARS_WITH_SOURCE_FILE})"

VALIDATE_PRICE_FILES = f"""
SELECT path, status,
    CASE WHEN status = 'missing_columns' THEN array_to_string(absent, ',') END AS missing_columns,
    coalesce(len(lines[2:]), 0) AS data_rows,
    coalesce(len(list_filter(lines[2:], lambda cells: len(cells) <> len(names))), 0) AS ragged_rows,
    coalesce(usable_rows, 0) AS usable_rows
FROM ({_PARSED_FILES})
LEFT JOIN (SELECT source_file, count(*) AS usable_rows FROM ({_FILE_ROWS}) GROUP BY ALL)
    ON path = source_file
"""

VALID_UPDATES = f"""
SELECT * FROM (
    SELECT DISTINCT date, upper(ticker) AS ticker, {_FINITE_MEASURES}, update_id, fetched_at
    FROM price_updates
) WHERE {_VALID_BAR_CONDITION}
"""

LATEST_UPDATES = f"""
SELECT * FROM ({VALID_UPDATES})
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at DESC, update_id DESC) = 1
"""

MERGE_PRICE_UPDATES = f"""
WITH history AS ({CLEAN_PRICES}), newest AS ({LATEST_UPDATES})
SELECT history.*, NULL::BIGINT AS update_id, 'kept' AS change
FROM history ANTI JOIN newest USING (ticker, date)
UNION ALL
SELECT newest.* EXCLUDE (fetched_at), if(history.close IS NULL, 'inserted', 'replaced')
FROM newest LEFT JOIN history USING (ticker, date)
"""

BAR_REVISION_HISTORY = f"""
WITH feed AS ({VALID_UPDATES}), entries AS (
    SELECT * FROM feed
    UNION ALL BY NAME
    SELECT * FROM ({CLEAN_PRICES}) SEMI JOIN feed USING (ticker, date)
), changes AS (
    SELECT * FROM entries
    QUALIFY [{_MEASURES}] IS DISTINCT FROM lag([{_MEASURES}])
        OVER (PARTITION BY ticker, date ORDER BY fetched_at NULLS FIRST, update_id)
)
SELECT date, ticker, {_MEASURES}, (row_number() OVER w)::INT AS version,
    fetched_at AS valid_from, lead(fetched_at) OVER w AS valid_to,
    lead(update_id) OVER w IS NULL AS is_current
FROM changes WINDOW w AS (PARTITION BY ticker, date ORDER BY fetched_at NULLS FIRST, update_id)
"""
