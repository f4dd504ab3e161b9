"""Union the result files of all archived runs, resolving columns by each file's own header."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    nullif,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from tickloom.functions.csv_text import (
    get_cell_by_name,
    data_records,
    header_record,
    split_cells,
)
from tickloom.functions.numeric import format_fixed_decimals
from tickloom.functions.text import parse_number, parse_whole_number
from tickloom.operators.archive import (
    LINEAGE_COLUMNS,
    RESULT_FILES,
    Archive,
    list_result_files,
)
from tickloom.sources.scratch import materialize

# The expected columns for each kind of result file, in their usual order.
RESULT_COLUMNS = {
    "model": "timestamp_utc model split_date test_rows accuracy f1 area_under_roc".split(),
    "backtest": (
        "strategy periods cumulative_return annualized_return sharpe_ratio max_drawdown win_rate "
        "mean_daily_return daily_volatility accuracy f1 transaction_cost tickers prediction_rows"
    ).split(),
    "benchmark": (
        "engine ticker_count partitions rows runtime_seconds memory_delta_mb "
        "estimated_t3_large_cost_usd"
    ).split(),
    "stage": (
        "run_id ticker_limit model stage runtime_seconds timestamp git_commit hostname"
    ).split(),
}
_TEXT_COLUMNS = {"timestamp_utc", "model", "split_date", "strategy", "engine"}

# Maps stage columns to the lineage columns that fill their nulls.
_STAGE_FALLBACK_COLUMNS = {
    "run_id": "run_id",
    "ticker_limit": "ticker_limit",
    "model": "experiment_model",
    "timestamp": "experiment_timestamp",
    "git_commit": "git_commit",
    "hostname": "hostname",
}

# Report columns (after ``run_id`` and ``ticker_limit``) and row limits for each summary.
VIEW_COLUMNS = {
    "model": "model accuracy f1 area_under_roc test_rows".split(),
    "backtest": (
        "experiment_model strategy cumulative_return annualized_return sharpe_ratio max_drawdown "
        "win_rate"
    ).split(),
    "benchmark": (
        "engine ticker_count partitions runtime_seconds estimated_t3_large_cost_usd"
    ).split(),
    "stage": "model stage runtime_seconds timestamp git_commit hostname".split(),
}
VIEW_ROW_LIMITS = {"model": 30, "backtest": 30, "benchmark": 30, "stage": 60}

# Wide schemas slow down query planning, so less frequent columns overflow into ``other_cells``.
_MAX_EXTRA_COLUMNS = 500
_OTHER_CELLS = "other_cells"


def _parse_csv_texts(texts: DataFrame) -> DataFrame:
    content = col("content")
    parsed = texts.withColumns(
        {
            "header": split_cells(header_record(content)),
            "rows": transform(data_records(content), split_cells),
        }
    )
    max_row_width = array_max(transform("rows", lambda cells: size(cells)))
    problem = (
        when(isnull("source_file"), "missing")
        .when(content.isNull(), "unreadable")
        .when(isnull("header"), "empty")
        .when(max_row_width > size("header"), "overlong_row")
    )
    return parsed.withColumn("problem", problem).drop("content")


def _parse_csv_chunks(archive: Archive, kinds: Sequence[str]) -> DataFrame:
    """Parse each chunk with its own header, windowing only over row counts and problems."""
    chunks = archive.texts.pieces([RESULT_FILES[kind] for kind in kinds], is_csv=True)
    parsed = materialize(
        _parse_csv_texts(chunks.withColumnRenamed("path", "source_file")),
        "result-pieces",
    )
    modified_times = archive.texts.folder.files.select(
        col("path").alias("part"), "modified"
    )
    chunk_key = ["part", "position"]
    offset_window = Window.partitionBy("source_file").orderBy("modified", *chunk_key)
    chunk_offsets = (
        parsed.select("source_file", *chunk_key, "problem", size("rows").alias("size"))
        .join(modified_times, "part")
        .withColumn(
            "problem", F.max("problem").over(Window.partitionBy("source_file", "part"))
        )
        .withColumn("size", when(isnull("problem"), col("size")).otherwise(0))
        .withColumn(
            "rows_before", (F.sum("size").over(offset_window) - col("size")).cast("int")
        )
    )
    result_files = list_result_files(archive.runs, "copies", *kinds).drop("copies")
    matched = result_files.join(chunk_offsets.drop("modified", "size"), "source_file")
    matched = matched.join(parsed.select(*chunk_key, "header", "rows"), chunk_key).drop(
        *chunk_key
    )
    missing = result_files.where(isnull("source_file")).withColumn(
        "problem", lit("missing")
    )
    return matched.unionByName(missing, allowMissingColumns=True)


def parse_results(archive: Archive, *kinds: str) -> DataFrame:
    """Return the ``header``, data ``rows`` and any ``problem`` per run, result kind and file chunk.

    ``rows_before`` counts the rows in earlier chunks; a packed file is a single chunk. ``rows`` is
    null for any file or report part with a problem. A row longer than the header counts as a
    problem, because its cells are misaligned with the column names.
    """
    if archive.texts.folder is None:
        texts = list_result_files(archive.runs, "content", *kinds)
        parsed = _parse_csv_texts(texts).withColumn("rows_before", lit(0))
    else:
        parsed = _parse_csv_chunks(archive, kinds or list(RESULT_FILES))
    return parsed.withColumn("rows", when(isnull("problem"), col("rows")))


def find_result_problems(results: DataFrame) -> DataFrame:
    """Find result files that are missing, invalid, or exceed the summary column limit."""
    too_wide = when(size("header") > _MAX_EXTRA_COLUMNS, "too_many_columns")
    validated = results.withColumn("problem", coalesce("problem", too_wide))
    problems = validated.where(isnotnull("problem"))
    return problems.select("run_id", "result_kind", "source_file", "problem").distinct()


def explode_result_rows(results: DataFrame) -> DataFrame:
    """Explode results to one row per CSV record, with a 1-based ``row_index`` and its ``cells``."""
    # An inner explode would make Spark parse every file again just to filter out empty arrays.
    rows = results.select(
        "*", posexplode_outer("rows").alias("row_index", "cells")
    ).drop("rows")
    row_number = col("rows_before") + col("row_index") + 1
    return rows.where(isnotnull("cells")).withColumn("row_index", row_number)


def explode_result_cells(results: DataFrame) -> DataFrame:
    """Explode results to one row per non-empty data cell, regardless of each file's schema."""
    cells = explode_result_rows(results).select(
        "*", posexplode("cells").alias("position", "value")
    )
    name = get("header", "position")
    is_first_occurrence = array_position("header", name) == col("position") + 1
    return cells.where((col("value") != "") & is_first_occurrence).select(
        "run_id",
        "ticker_limit",
        "experiment_model",
        "result_kind",
        "source_file",
        "row_index",
        name.alias("column_name"),
        "value",
    )


def get_result_text(kind: str, name: str) -> Column:
    """Return a raw field from ``explode_result_rows``; null stage fields fall back to lineage."""
    cell = get_cell_by_name(name)
    if kind == "stage" and name in _STAGE_FALLBACK_COLUMNS:
        return coalesce(cell, col(_STAGE_FALLBACK_COLUMNS[name]).cast("string"))
    return cell


def get_result_value(kind: str, name: str) -> Column:
    """Cast an expected field from ``explode_result_rows``; invalid numbers become null."""
    text = get_result_text(kind, name)
    if name == "ticker_limit":
        return parse_whole_number(text)
    is_text = name != "runtime_seconds" if kind == "stage" else name in _TEXT_COLUMNS
    return text if is_text else parse_number(text)


def _get_lineage_columns(kind: str) -> tuple[str, ...]:
    return (
        ("source_file",)
        if kind == "stage"
        else (*LINEAGE_COLUMNS, "source_file", "result_kind")
    )


def _rows_of(results: DataFrame, kind: str) -> DataFrame:
    return explode_result_rows(results.where(col("result_kind") == kind))


def build_typed_summary(
    results: DataFrame, kind: str, names: Sequence[str] = ()
) -> DataFrame:
    """Select lineage columns, then the typed expected columns of ``kind`` (or only ``names``)."""
    values = (
        get_result_value(kind, name).alias(name)
        for name in names or RESULT_COLUMNS[kind]
    )
    summary = _rows_of(results, kind).select(
        *_get_lineage_columns(kind), "row_index", *values
    )
    return summary.withColumnRenamed("rows", "row_count")


def _find_extra_columns(results: DataFrame, kind: str) -> list[str]:
    """Return the most frequent extra column names, up to the limit plus one to detect overflow."""
    valid_results = results.where((col("result_kind") == kind) & isnull("problem"))
    names = valid_results.select(
        "source_file", explode("header").alias("name")
    ).distinct()
    counts = (
        names.where(~col("name").isin(*RESULT_COLUMNS[kind])).groupBy("name").count()
    )
    return [
        row.name
        for row in counts.orderBy(desc("count"), "name").take(_MAX_EXTRA_COLUMNS + 1)
    ]


def _other_cells_to_json(names: Sequence[str]) -> Column:
    """Serialize a row's non-empty cells outside ``names`` as a JSON array of name/value pairs."""
    cells = arrays_zip(col("header").alias("name"), col("cells").alias("value"))
    other_cells = F.filter(
        cells, lambda cell: (cell["value"] != "") & ~cell["name"].isin(*names)
    )
    return nullif(to_json(other_cells), lit("[]"))


def build_text_summary(results: DataFrame, kind: str) -> DataFrame:
    """Select lineage columns, then all cells of one result kind as raw text. Triggers a Spark job.

    Case-insensitive column name collisions are resolved by appending underscores.
    """
    lineage = (*_get_lineage_columns(kind), "row_index")
    extra_cols = _find_extra_columns(results, kind)
    names = [*RESULT_COLUMNS[kind], *sorted(extra_cols[:_MAX_EXTRA_COLUMNS])]
    overflow = (
        [_other_cells_to_json(names).alias(_OTHER_CELLS)]
        if extra_cols[_MAX_EXTRA_COLUMNS:]
        else []
    )
    used_names = {"", *lineage, *(_OTHER_CELLS for _ in overflow)}
    columns = []
    for name in names:
        alias = name
        while alias.lower() in used_names:
            alias += "_"
        used_names.add(alias.lower())
        columns.append(get_result_text(kind, name).alias(alias))
    return _rows_of(results, kind).select(*lineage, *columns, *overflow)


def format_summary_view(results: DataFrame, kind: str) -> DataFrame:
    """Format the first rows of a summary as numbered text rows, with doubles to four decimals."""
    sort_cols = ("run_id", "row_index")
    rows = _rows_of(results, kind)
    first_rows = (
        rows.orderBy(*sort_cols)
        .limit(VIEW_ROW_LIMITS[kind])
        .agg(
            collect_list(struct(*sort_cols, *rows.drop(*sort_cols).columns)).alias(
                "rows"
            )
        )
        .select(posexplode(sort_array("rows")).alias("index", "row"))
        .select((col("index") + 1).alias("line"), "row.*")
    )
    names = ("run_id", "ticker_limit", *VIEW_COLUMNS[kind])
    result_cols = {
        name: get_result_value(kind, name)
        for name in names
        if name in RESULT_COLUMNS[kind]
    }
    typed = first_rows.withColumns(result_cols).select("line", *names)

    def format_column(name: str) -> Column:
        if typed.schema[name].dataType.typeName() == "double":
            return format_fixed_decimals(name, 4)
        return coalesce(col(name).cast("string"), lit(""))

    return typed.withColumns({name: format_column(name) for name in names})
