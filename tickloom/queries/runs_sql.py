"""DuckDB SQL equivalents of the experiment archive queries."""

from tickloom.queries.inputs_sql import (
    parse_csv_rows_sql,
    split_lines_sql,
    number,
    strip_whitespace_sql,
)

_FILES = """
SELECT *, segments[1] AS run_id, array_to_string(segments[2:-2], '/') AS folder,
    len(segments) = 2 AND segments[2] = 'metadata.txt' AS is_metadata,
    CASE segments[-1] WHEN 'model_metrics.csv' THEN 'model'
        WHEN 'backtest_metrics.csv' THEN 'backtest'
        WHEN 'benchmark_results.csv' THEN 'benchmark'
        WHEN 'stage_times.csv' THEN 'stage' END AS result_kind
FROM (SELECT path, content, string_split(path, '/') AS segments FROM run_files)
WHERE len(segments) > 1 AND segments[1] <> 'summary_plots'
"""

DISCOVER_RUNS = rf"""
SELECT run_id,
    regexp_full_match(run_id, '\d{{4}}-\d\d-\d\d_(\d{{4}}|\d{{6}})_limit_\d+_[\w.-]+')
        AS is_timestamped,
    bool_or(is_metadata) AS has_metadata, count(*) AS file_count
FROM ({_FILES}) GROUP BY run_id HAVING has_metadata OR count(result_kind) > 0
"""

RESOLVE_RESULT_FILES = f"""
SELECT run_id, result_kind,
    first(path ORDER BY len(segments) > 2, folder <> 'results', folder <> 'data/results', segments)
        AS source_file,
    count(*) AS copies
FROM ({_FILES}) WHERE result_kind IS NOT NULL GROUP BY run_id, result_kind
"""

PARSE_RUN_METADATA = f"""
SELECT run_id, {strip_whitespace_sql("split_part(line, '=', 1)")} AS key,
    arg_max({strip_whitespace_sql("substr(line, strpos(line, '=') + 1)")}, place) AS value
FROM (
    SELECT run_id, unnest(text) AS line, generate_subscripts(text, 1) AS place
    FROM (SELECT run_id, {split_lines_sql("content")} AS text FROM ({_FILES}) WHERE is_metadata)
) WHERE line LIKE '%=%' AND line NOT LIKE '- %' AND line NOT LIKE '%:' GROUP BY ALL
"""


def _parse_integer_sql(text: str) -> str:
    return rf"CASE WHEN regexp_full_match({text}, '[+-]?\d+') THEN try_cast({text} AS BIGINT) END"


def _metadata_value_sql(key: str) -> str:
    return f"max(value) FILTER (key = '{key}')"


RUN_CATALOG = f"""
SELECT run_id,
    coalesce({_parse_integer_sql(_metadata_value_sql("ticker_limit"))}, {_parse_integer_sql(_metadata_value_sql("limit"))},
        {_parse_integer_sql("regexp_extract('_' || run_id || '_', '_limit_([0-9]+)_', 1)")}) AS ticker_limit,
    coalesce(nullif({_metadata_value_sql("model")}, ''),
        CASE WHEN contains(run_id, 'logistic_regression') THEN 'logistic_regression'
            WHEN contains(run_id, 'random_forest') THEN 'random_forest'
            WHEN contains(run_id, 'baseline') THEN 'baseline' END) AS experiment_model,
    {_metadata_value_sql("timestamp")} AS experiment_timestamp, {_metadata_value_sql("hostname")} AS hostname,
    {_metadata_value_sql("git_commit")} AS git_commit
FROM ({DISCOVER_RUNS}) LEFT JOIN ({PARSE_RUN_METADATA}) USING (run_id) GROUP BY run_id
"""

_RESULT_ROWS = f"""
SELECT * EXCLUDE (lines), generate_subscripts(lines[2:], 1)::INT AS row_index,
    lines[1] AS names, unnest(lines[2:]) AS cells
FROM (
    SELECT catalog.*, source_file, result_kind, {parse_csv_rows_sql("content")} AS lines
    FROM ({RUN_CATALOG}) AS catalog JOIN ({RESOLVE_RESULT_FILES}) USING (run_id)
    JOIN run_files ON path = source_file
) WHERE list_max(list_transform(lines, lambda cells: len(cells))) = len(lines[1])
"""

SUMMARIZE_EXPERIMENTS = f"""
SELECT run_id, ticker_limit, experiment_model, result_kind, source_file, row_index, column_name,
    cells[list_position(names, column_name)] AS value
FROM (SELECT *, unnest(list_distinct(names)) AS column_name FROM ({_RESULT_ROWS}))
WHERE value <> ''
"""


def _field_value_sql(name: str) -> str:
    return f"nullif(cells[list_position(names, '{name}')], '')"


def _summary(kind: str, string_columns: str, numeric_columns: str) -> str:
    columns = [f"{_field_value_sql(name)} AS {name}" for name in string_columns.split()]
    columns += [
        f'{number(_field_value_sql(name))} AS "{name}"'
        for name in numeric_columns.split()
    ]
    return f"""
    SELECT * EXCLUDE (names, cells), {", ".join(columns)}
    FROM ({_RESULT_ROWS}) WHERE result_kind = '{kind}'
    """


SUMMARY_MODEL_METRICS = _summary(
    "model", "timestamp_utc model split_date", "test_rows accuracy f1 area_under_roc"
)

SUMMARY_BACKTEST_METRICS = _summary(
    "backtest",
    "strategy",
    "periods cumulative_return annualized_return sharpe_ratio max_drawdown win_rate "
    "mean_daily_return daily_volatility accuracy f1 transaction_cost tickers prediction_rows",
)

_BENCHMARKS = _summary(
    "benchmark",
    "engine",
    "ticker_count partitions rows runtime_seconds memory_delta_mb estimated_t3_large_cost_usd",
)

SUMMARY_BENCHMARKS = f'SELECT * RENAME ("rows" AS row_count) FROM ({_BENCHMARKS})'

SUMMARY_STAGE_TIMES = f"""
SELECT source_file, row_index, coalesce({_field_value_sql("run_id")}, run_id) AS run_id,
    CASE WHEN {_field_value_sql("ticker_limit")} IS NULL THEN ticker_limit
        WHEN written_limit = trunc(written_limit) THEN try_cast(written_limit AS BIGINT)
        END AS ticker_limit,
    coalesce({_field_value_sql("model")}, experiment_model) AS model, {_field_value_sql("stage")} AS stage,
    {number(_field_value_sql("runtime_seconds"))} AS runtime_seconds,
    coalesce({_field_value_sql("timestamp")}, experiment_timestamp) AS "timestamp",
    coalesce({_field_value_sql("git_commit")}, git_commit) AS git_commit,
    coalesce({_field_value_sql("hostname")}, hostname) AS hostname
FROM (SELECT *, {number(_field_value_sql("ticker_limit"))} AS written_limit FROM ({_RESULT_ROWS}))
WHERE result_kind = 'stage'
"""

COMPARABLE_BENCHMARKS = f"""
SELECT run_id, row_index, ticker_limit, engine, ticker_count, partitions, runtime_seconds
FROM ({SUMMARY_BENCHMARKS}) WHERE ticker_limit IS NOT NULL
QUALIFY ticker_count = if(bool_or(ticker_count = ticker_limit) OVER (),
    ticker_limit, max(ticker_count) OVER (PARTITION BY run_id))
"""

METRIC_SERIES = f"""
WITH stages AS ({SUMMARY_STAGE_TIMES}), models AS ({SUMMARY_MODEL_METRICS}),
    backtests AS ({SUMMARY_BACKTEST_METRICS}),
points (series, group_value, ticker_limit, value) AS (
    SELECT 'engine_runtime', engine, ticker_limit, runtime_seconds FROM ({COMPARABLE_BENCHMARKS})
    UNION ALL SELECT 'stage_runtime', stage, ticker_limit, runtime_seconds FROM stages
        WHERE stage IS DISTINCT FROM 'total_pipeline'
    UNION ALL SELECT 'total_runtime', model, ticker_limit, runtime_seconds FROM stages
        WHERE stage = 'total_pipeline'
    UNION ALL SELECT 'accuracy', model, ticker_limit, accuracy FROM models
    UNION ALL SELECT 'f1', model, ticker_limit, f1 FROM models
    UNION ALL SELECT 'cumulative_return', strategy, ticker_limit, cumulative_return FROM backtests
    UNION ALL SELECT 'sharpe_ratio', strategy, ticker_limit, sharpe_ratio FROM backtests
    UNION ALL SELECT 'max_drawdown', strategy, ticker_limit, max_drawdown FROM backtests
)
SELECT series, group_value, ticker_limit, count(value) AS samples, avg(value) AS mean_value
FROM points WHERE ticker_limit IS NOT NULL GROUP BY ALL
"""

_FORMATTED_METRICS = ", ".join(
    f"coalesce(printf('%.4f', {name}), 'nan') AS {name}"
    for name in "cumulative_return annualized_return sharpe_ratio max_drawdown win_rate".split()
)

SUMMARY_VIEW = f"""
SELECT (row_number() OVER (ORDER BY run_id, row_index))::INT AS line, run_id,
    coalesce(ticker_limit::VARCHAR, '') AS ticker_limit,
    coalesce(experiment_model, '') AS experiment_model, coalesce(strategy, '') AS strategy,
    {_FORMATTED_METRICS}
FROM ({SUMMARY_BACKTEST_METRICS}) QUALIFY line <= 30
"""

_STAGES = "['download', 'feature_engineering', 'train', 'backtest', 'benchmark']"

AUDIT_RUNS = f"""
WITH facts AS (
    SELECT run_id,
        CASE WHEN value IS NULL THEN 'unrecorded' WHEN value = '0' THEN 'succeeded'
            ELSE 'failed' END AS outcome,
        list_filter(['model', 'backtest', 'benchmark', 'stage'],
            lambda kind: NOT list_contains(coalesce(kinds, []), kind)) AS missing_results,
        list_filter({_STAGES}, lambda stage: list_contains(named, stage)) AS recorded
    FROM ({DISCOVER_RUNS})
    LEFT JOIN (FROM ({PARSE_RUN_METADATA}) WHERE key = 'exit_code') USING (run_id)
    LEFT JOIN (
        SELECT run_id, list(result_kind) AS kinds FROM ({RESOLVE_RESULT_FILES}) GROUP BY ALL
    ) USING (run_id)
    LEFT JOIN (
        SELECT split_part(source_file, '/', 1) AS folder, list(stage) AS named
        FROM ({SUMMARY_STAGE_TIMES}) GROUP BY ALL
    ) ON folder = run_id
)
SELECT run_id, outcome, missing_results, len(recorded)::INT AS stages_recorded,
    CASE outcome WHEN 'failed' THEN coalesce(recorded[-1], 'download')
        WHEN 'unrecorded'
        THEN list_filter({_STAGES}, lambda stage: NOT list_contains(recorded, stage))[1]
        END AS restart_stage
FROM facts
"""

RUN_FAILURE_REASONS = rf"""
WITH logs AS (
    SELECT path, content, list_filter(
        list_transform(
            regexp_split_to_array(content, '\r\n|\r|\n'), lambda l: trim(l, ' ' || chr(9))
        ), lambda l: l <> '') AS lines,
        list_filter(lines, lambda l: regexp_matches(l, 'ERROR|Error:|Exception:')) AS errors
    FROM run_files
)
SELECT run_id, outcome, value AS exit_code,
    CASE WHEN path IS NULL THEN 'missing' WHEN content IS NULL THEN 'unreadable' ELSE 'ok' END
        AS log_status,
    coalesce(len(errors), 0) AS error_lines, errors[-1] AS reason, lines[-1] AS last_line
FROM ({AUDIT_RUNS})
LEFT JOIN (FROM ({PARSE_RUN_METADATA}) WHERE key = 'exit_code') USING (run_id)
LEFT JOIN logs ON path = run_id || '/run.log'
WHERE outcome <> 'succeeded'
"""

RUN_LEADERBOARD = f"""
WITH backtests AS (
    SELECT run_id,
        last(sharpe_ratio ORDER BY row_index) FILTER (strategy = 'model_long_cash') AS model_sharpe,
        last(sharpe_ratio ORDER BY row_index) FILTER (strategy = 'equal_weight_buy_hold')
            AS buy_hold_sharpe
    FROM ({SUMMARY_BACKTEST_METRICS}) GROUP BY run_id
), models AS (
    SELECT run_id, last(accuracy ORDER BY row_index) AS accuracy
    FROM ({SUMMARY_MODEL_METRICS}) WHERE model = experiment_model GROUP BY run_id
)
SELECT ticker_limit,
    (row_number() OVER (PARTITION BY ticker_limit ORDER BY model_sharpe DESC, run_id))::INT
        AS place,
    run_id, experiment_model, model_sharpe AS sharpe_ratio, buy_hold_sharpe, accuracy
FROM ({DISCOVER_RUNS}) JOIN ({RUN_CATALOG}) USING (run_id) JOIN backtests USING (run_id)
LEFT JOIN models USING (run_id)
WHERE is_timestamped AND ticker_limit IS NOT NULL AND model_sharpe IS NOT NULL
QUALIFY place <= 10
"""

STAGE_SLOWDOWNS = f"""
SELECT git_commit, stage, count(*) AS samples, median(runtime_seconds / usual) AS median_ratio,
    max(runtime_seconds / usual) AS worst_ratio
FROM (
    SELECT *, median(runtime_seconds) OVER (PARTITION BY stage, model, ticker_limit) AS usual
    FROM ({SUMMARY_STAGE_TIMES})
    WHERE stage IS NOT NULL AND model IS NOT NULL AND ticker_limit IS NOT NULL
        AND git_commit IS NOT NULL AND runtime_seconds IS NOT NULL
) WHERE usual > 0 GROUP BY git_commit, stage
"""
