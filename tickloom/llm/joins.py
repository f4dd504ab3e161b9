"""Helpers for joining results back to documents, avoiding a shuffle of the text where possible."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    struct,
    xxhash64,
)

BROADCAST_BYTES_SETTING = "spark.tickloom.maxBroadcastBytes"
_DEFAULT_BROADCAST_BYTES = 32 << 20
_ROW_OVERHEAD_BYTES = 24


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the estimated size of ``df`` is within the configured threshold.

    ``df`` should be materialized and have a flat schema. A larger table falls back to a shuffle
    join, where Spark splits skewed partitions.
    """
    threshold = df.sparkSession.conf.get(
        BROADCAST_BYTES_SETTING, str(_DEFAULT_BROADCAST_BYTES)
    )
    row_bytes = lit(_ROW_OVERHEAD_BYTES + 8 * len(df.columns))
    for name, dtype in df.dtypes:
        if dtype in ("string", "binary"):
            row_bytes += coalesce(octet_length(name), lit(0))
    total_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    return broadcast(df) if total_bytes <= int(threshold) else df


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. Each key column appears once in the result."""
    left = left_df.alias("l")
    right = right_df.alias("r")
    conditions = [col(f"l.{key}").eqNullSafe(col(f"r.{key}")) for key in keys]
    right_columns = [f"r.{name}" for name in right_df.columns if name not in keys]
    return left.join(right, conditions, how).select("l.*", *right_columns)


def content_key(*columns: str) -> Column:
    """Hash the given columns to distinguish rows with a duplicate or null ``doc_id``."""
    values = [col(name).cast("string") for name in columns]
    return xxhash64(*values, *(value.isNull() for value in values)).alias("content_key")


def without(
    docs: DataFrame, excluded: DataFrame, content_columns: Sequence[str]
) -> DataFrame:
    """Anti-join against ``excluded``, a materialized table of ``doc_id`` and ``content_key``."""
    keyed = docs.select(
        "doc_id", content_key(*content_columns), struct("*").alias("row")
    ).alias("l")
    keys = broadcast_if_small(excluded.select("doc_id", "content_key")).alias("r")
    conditions = [col(f"l.{key}").eqNullSafe(col(f"r.{key}")) for key in keys.columns]
    return keyed.join(keys, conditions, "left_anti").select("row.*")
