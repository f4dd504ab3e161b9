"""Validate and parse CSV price exports, resolving columns from each file's own header."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_size,
    col,
    concat_ws,
    count,
    count_if,
    isnotnull,
    isnull,
    min_by,
    struct,
    when,
)

from tickloom.functions.csv_text import get_cell_by_name
from tickloom.functions.text import empty_to_null
from tickloom.operators.bars import DEDUP_ORDER, is_usable, cast_bars
from tickloom.schemas import BAR_COLUMNS, BAR_KEY, MEASURES, REQUIRED_BAR_COLUMNS
from tickloom.sources.csv_files import CsvFiles

_VALIDATION_COLUMNS = ("path", "status", "missing_columns")


def _with_status(files: DataFrame) -> DataFrame:
    missing_cols = (
        when(~array_contains("header", name), name) for name in REQUIRED_BAR_COLUMNS
    )
    status = (
        when(~col("readable"), "unreadable")
        .when(isnull("header"), "empty")
        .when(isnotnull("missing_columns"), "missing_columns")
        .otherwise("ok")
    )
    df = files.withColumn(
        "missing_columns", empty_to_null(concat_ws(",", *missing_cols))
    )
    return df.withColumn("status", status)


def _cast_rows(df: DataFrame) -> DataFrame:
    raw_cols = {name: get_cell_by_name(name) for name in BAR_COLUMNS}
    has_adj_close = array_contains("header", "adj_close")
    raw_cols["adj_close"] = get_cell_by_name(
        when(has_adj_close, "adj_close").otherwise("close")
    )
    return cast_bars(df.withColumns(raw_cols))


def skipped_files(files: CsvFiles) -> DataFrame:
    """Return ``path``, ``status`` and ``missing_columns`` for files that cannot be loaded."""
    return (
        _with_status(files.headers)
        .where(col("status") != "ok")
        .select(*_VALIDATION_COLUMNS)
    )


def validate_files(files: CsvFiles) -> DataFrame:
    """Return each file's validation status and its counts of data, ragged and usable rows."""
    counts = (
        _cast_rows(files.rows)
        .groupBy(*files.headers.columns)
        .agg(
            count("cells").alias("data_rows"),
            count_if(array_size("cells") != array_size("header")).alias("ragged_rows"),
            count_if(is_usable()).alias("usable_rows"),
        )
    )
    usable_count = when(col("status") == "ok", col("usable_rows")).otherwise(0)
    return _with_status(counts).select(
        *_VALIDATION_COLUMNS,
        "data_rows",
        "ragged_rows",
        usable_count.alias("usable_rows")
    )


def file_rows(files: CsvFiles) -> DataFrame:
    """Return usable rows from all valid files with their ``source_file``, including duplicates."""
    loadable_rows = _with_status(files.rows).where(col("status") == "ok")
    bars = _cast_rows(loadable_rows).where(is_usable())
    return bars.select(*BAR_COLUMNS, col("path").alias("source_file"))


def deduplicate_bars_with_source(bars: DataFrame) -> DataFrame:
    """Deduplicate bars by ticker and date, breaking ties by ascending ``source_file``."""
    # Negate the measures so a single min_by orders by measures descending, then path ascending.
    sort_keys = [expr for name in DEDUP_ORDER for expr in (isnull(name), -col(name))]
    top_bar = min_by(
        struct(*MEASURES, "source_file"), struct(*sort_keys, "source_file")
    )
    return bars.groupBy(*BAR_KEY).agg(top_bar.alias("best")).select(*BAR_KEY, "best.*")
