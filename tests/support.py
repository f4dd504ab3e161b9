"""Helpers for building small inputs and for comparing tables regardless of row order."""

import csv
import math
from collections.abc import Iterable, Sequence
from datetime import date, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

NAN, INF = math.nan, math.inf


def day(offset: int) -> date:
    """Return the date ``offset`` days after 2024-01-01, the default training end date."""
    return date(2024, 1, 1) + timedelta(days=offset)


def make_arrow_table(rows: Iterable[Sequence | dict], schema: str) -> pa.Table:
    """Build an Arrow table from tuples or dicts, filling missing fields with null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_dataframe(
    spark: SparkSession, rows: Iterable[Sequence | dict], schema: str
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def write_parquet(path: Path, rows: Iterable[Sequence | dict], schema: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)
    return str(path)


def write_files(output_dir: Path, files: dict[str, str | bytes]) -> str:
    for name, content in files.items():
        (output_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(output_dir)


def read_report(path: Path | str) -> list[dict]:
    """Read a directory of CSV part files with Python's ``csv`` module."""
    rows = []
    for part_path in sorted(Path(path).glob("part-*.csv")):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def bar(
    day_offset: int, ticker: str | None, close: float | None, volume: float = 100.0
) -> tuple:
    """Build a bar for ``day(day_offset)`` with all prices set to ``close``."""
    return (day(day_offset), ticker, close, close, close, close, close, volume)


def to_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: tuple) -> tuple:
    """Return a sort key with floats last, so rounding errors cannot reorder keyed rows."""
    exact_values = [repr(value) for value in row if isinstance(value, str | int)]
    dates = [value.isoformat() for value in row if isinstance(value, date)]
    null_flags = [value is None for value in row]
    floats = [f"{value + 0.0:.6e}" for value in row if isinstance(value, float)]
    return exact_values, dates, null_flags, floats


def _values_match(left, right, tolerance: float) -> bool:
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        pairs = zip(left, right)
        return len(left) == len(right) and all(
            _values_match(*pair, tolerance) for pair in pairs
        )
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return left == right


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> int:
    """Assert that two tables or lists of tuples match as multisets, and return the row count."""
    actual, expected = (
        sorted(rows if isinstance(rows, list) else to_tuples(rows), key=_sort_key)
        for rows in (actual, expected)
    )
    mismatches = [
        pair for pair in zip(actual, expected) if not _values_match(*pair, tolerance)
    ]
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows, not {len(expected)}: {mismatches[:1]}"
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(actual)} rows differ (actual, expected): {mismatches[:2]}"
    return len(actual)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet file in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


def assert_matches_sql(
    result: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> int:
    expected = connection.sql(sql).to_arrow_table()
    assert result.columns == expected.column_names
    return assert_same_rows(result, expected)
