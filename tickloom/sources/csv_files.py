"""Read multiple CSV files in a single scan, parsing each with its own header."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode_outer, lower

from tickloom.functions.barrier import pushdown_barrier
from tickloom.functions.csv_text import data_records, header_record, split_cells
from tickloom.schemas import TEXT_FILES_SCHEMA
from tickloom.sources.filesystem import require_path
from tickloom.sources.folders import Folder, list_folder
from tickloom.sources.pieces import read_headers, read_chunks
from tickloom.sources.tables import is_parquet, has_low_scan_parallelism

_FILE_COLUMNS = ("path", "readable", "header")


@dataclass(frozen=True)
class CsvFiles:
    """A collection of CSV files, represented as two DataFrames.

    ``headers`` holds each file's ``path``, ``readable`` flag and ``header``: an array of lowercase
    column names, or null if the file has no text. ``rows`` adds a ``cells`` array for each data
    record. A file with no data records appears in ``rows`` once, with null ``cells``.
    """

    headers: DataFrame
    rows: DataFrame


def _parse_header(record: Column) -> Column:
    return pushdown_barrier(split_cells(lower(record)))


def _parse_records(records: DataFrame) -> DataFrame:
    cells = pushdown_barrier(split_cells(col("record")))
    return records.select(*_FILE_COLUMNS, cells.alias("cells"))


def parse_csv_files(files: DataFrame, spread: bool) -> CsvFiles:
    """Parse each file's ``content``. If ``spread`` is set, rebalance the records across tasks."""
    content = col("content")
    with_headers = files.withColumns(
        {
            "readable": content.isNotNull(),
            "header": _parse_header(header_record(content)),
        }
    )
    record_col = explode_outer(data_records(content)).alias("record")
    records = with_headers.select(*_FILE_COLUMNS, record_col)
    rows = _parse_records(records.hint("rebalance") if spread else records)
    return CsvFiles(with_headers.select(*_FILE_COLUMNS), rows)


def read_csv_folder(folder: Folder) -> CsvFiles:
    """Read the listed CSV files, splitting large ones into independently parsed chunks."""
    headers = read_headers(folder)
    chunks = read_chunks(folder, is_csv=True)
    return CsvFiles(
        parse_csv_files(headers, False).headers, parse_csv_files(chunks, False).rows
    )


def read_csv_files(spark: SparkSession, path: str) -> CsvFiles:
    """Read a CSV file, a folder of CSV files, or a Parquet table of CSV file contents."""
    require_path(spark, path, "CSV files")
    if not is_parquet(path):
        return read_csv_folder(list_folder(spark, path))
    files = spark.read.schema(TEXT_FILES_SCHEMA).parquet(path)
    return parse_csv_files(files, spread=has_low_scan_parallelism(spark, path))
