"""DuckDB SQL reference implementations of the download queries."""

from tickloom.queries.inputs_sql import (
    parse_date_prefix_sql,
    split_lines_sql,
    number,
    strip_whitespace_sql,
)
from tickloom.schemas import MEASURES

RESOLVE_UNIVERSE = f"""
WITH sourced AS (
    SELECT *, CASE WHEN len(arg_tickers) > 0 THEN 'arg_tickers'
        WHEN arg_ticker_file IS NOT NULL THEN 'arg_ticker_file'
        WHEN config_ticker_file IS NOT NULL THEN 'config_ticker_file'
        ELSE 'config_tickers' END AS source
    FROM downloads
), listed AS (
    SELECT *, CASE source WHEN 'arg_tickers' THEN arg_tickers
        WHEN 'config_tickers' THEN config_tickers
        ELSE list_filter({split_lines_sql("coalesce(arg_ticker_file, config_ticker_file)")},
            lambda line: line <> '' AND line NOT LIKE '#%') END AS entries
    FROM sourced
), symbols AS (
    SELECT download_id, source, upper({strip_whitespace_sql("entry")}) AS ticker, min(place) AS place
    FROM (SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place FROM listed)
    WHERE (coalesce(ticker_limit, 0) <= 0 OR place <= ticker_limit) AND ticker <> ''
    GROUP BY ALL
)
SELECT download_id, ticker,
    (row_number() OVER (PARTITION BY download_id ORDER BY place) - 1)::INT AS position, source
FROM symbols
"""

_FRAME_CTES = f"""
universe AS ({RESOLVE_UNIVERSE}),
requests AS (
    SELECT download_id, header, coalesce(tickers, []) AS tickers,
        CASE WHEN len(list_filter(header, lambda c: c.level_1 IS NOT NULL)) = 0 THEN 'flat'
            WHEN len(list_filter(header, lambda c: list_contains(tickers, upper(c.level_0)))) > 0
            THEN 'ticker_first' ELSE 'field_first' END AS layout
    FROM downloads LEFT JOIN (
        SELECT download_id, list(ticker ORDER BY position) AS tickers FROM universe GROUP BY ALL
    ) USING (download_id)
), frame_columns AS (
    SELECT download_id, place,
        CASE layout WHEN 'flat' THEN tickers[1] WHEN 'ticker_first' THEN c.level_0
            ELSE c.level_1 END AS ticker,
        replace(lower({strip_whitespace_sql("if(layout = 'ticker_first', c.level_1, c.level_0)")}), ' ', '_')
            AS field
    FROM (SELECT *, unnest(header) AS c, generate_subscripts(header, 1) AS place FROM requests)
    WHERE (layout <> 'flat' OR len(tickers) = 1) AND list_contains(tickers, ticker)
), places AS (
    SELECT download_id, ticker,
        {", ".join(f"min(place) FILTER (field = '{name}') AS {name}_at" for name in MEASURES)}
    FROM frame_columns GROUP BY ALL
), bars AS (
    SELECT download_id, {parse_date_prefix_sql("bar_time")} AS date, ticker,
        {", ".join(f"{number(f'cells[{name}_at]')} AS {name}" for name in MEASURES)}
    FROM (SELECT * REPLACE (coalesce(adj_close_at, close_at) AS adj_close_at) FROM places)
    JOIN download_rows USING (download_id)
    WHERE date IS NOT NULL AND close IS NOT NULL
)
"""

INGEST_VENDOR_DOWNLOADS = f"WITH {_FRAME_CTES} SELECT * FROM bars"

AUDIT_DOWNLOADS = f"""
WITH {_FRAME_CTES}
SELECT download_id, layout,
    CASE WHEN len(tickers) = 0 THEN 'no_tickers'
        WHEN layout = 'flat' AND len(tickers) > 1 THEN 'flat_needs_one_ticker'
        WHEN layout <> 'flat' AND download_id NOT IN (SELECT download_id FROM places)
        THEN 'no_usable_ticker' ELSE 'ok' END AS status,
    len(tickers)::INT AS requested, coalesce(bar_rows, 0) AS bar_rows,
    list_filter(tickers, lambda t: NOT list_contains(coalesce(seen, []), t)) AS empty_tickers
FROM requests LEFT JOIN (
    SELECT download_id, count(*) AS bar_rows, list(DISTINCT ticker) AS seen FROM bars GROUP BY ALL
) USING (download_id)
"""
