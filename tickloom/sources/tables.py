"""Readers and writers for Parquet tables and CSV reports."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import StructType

from tickloom.functions.clock import INSTANT_FORMAT
from tickloom.sources.filesystem import require_path, total_bytes

# Bytes read per scan task under Spark's default settings.
SCAN_TASK_BYTES = 128 * 1024 * 1024

# Standard CSV: embedded quotes doubled, whitespace preserved, UTC timestamps with microseconds.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
    "timestampFormat": INSTANT_FORMAT,
}


def is_parquet(path: str) -> bool:
    return path.rstrip("/").lower().endswith(".parquet")


def read_parquet(spark: SparkSession, path: str, description: str) -> DataFrame:
    """Read a Parquet file or directory; ``description`` identifies it in a missing-path error."""
    require_path(spark, path, description)
    return spark.read.parquet(path)


def has_low_scan_parallelism(spark: SparkSession, path: str) -> bool:
    """Return whether the input is too small to produce one scan task per core.

    If so, rows that are expensive to parse are worth repartitioning. The same threshold also bounds
    the size of that shuffle.
    """
    return (
        total_bytes(spark, path)
        < spark.sparkContext.defaultParallelism * SCAN_TASK_BYTES
    )


def parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Return a Parquet writer with dictionary encoding off for doubles, which rarely repeat."""
    double_columns = (name for name, dtype in df.dtypes if dtype == "double")
    encoding_options = {
        f"parquet.enable.dictionary#{name}": False for name in double_columns
    }
    return df.write.format("parquet").options(**encoding_options)


def overwrite_parquet(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back."""
    parquet_writer(df).save(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a CSV report written by this module, distinguishing empty strings from nulls."""
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, nullValue="\0", lineSep="\n"
    )
    return reader.schema(schema).csv(path)


def overwrite_csv(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the report at ``path`` as CSV part files with headers and read it back."""
    df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)
    return read_csv(df.sparkSession, path, df.schema)


def append_csv(df: DataFrame, path: str) -> None:
    """Append CSV part files to ``path``. Each has its own header, so columns may differ."""
    df.write.mode("append").options(**_CSV_OPTIONS).csv(path)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a small single-partition DataFrame from literals, without needing a Python worker."""
    structs = array(*(struct(*map(lit, row)) for row in rows))
    typed_structs = structs.cast(f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(inline(typed_structs))
