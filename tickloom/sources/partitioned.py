"""Partitioned Parquet tables that jobs update in place, one set of partitions at a time.

Partitions are plain Parquet that any tool can read. Spark's dynamic partition overwrite is not
atomic, so new partition data is first staged in the table's ``_pending`` folder. If a job stops
mid-commit, reads fail until the next write completes that commit. Concurrent writers are not
supported.
"""

import json
import time
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    day,
    lit,
    max_by,
    pmod,
    struct,
    year,
)
from pyspark.sql.types import StructType

from tickloom.functions.casts import as_date
from tickloom.operators.key_filter import split_by_bloom_filter
from tickloom.sources.filesystem import (
    exists,
    is_file,
    move_files,
    list_visible_names,
    read_text,
    delete_folder,
    write_text,
)
from tickloom.sources.tables import parquet_writer, read_parquet

_PARTITION_COLUMN = "part"
_METADATA_FILE = "_table.json"
_PENDING_DIR = "_pending"
_PENDING_ROWS_DIR = f"{_PENDING_DIR}/rows"
_PENDING_PARTITIONS_FILE = f"{_PENDING_DIR}/partitions.json"
_OVERWRITTEN_MARKER = f"{_PENDING_ROWS_DIR}/_overwritten"
_VERSION = "version"

# Maximum number of keys to push down as an IN filter, which lets Parquet skip non-matching data.
_MAX_NAMED_KEYS = 200


@dataclass(frozen=True)
class PartitionLayout:
    """Partitioning of a table on ``column``, either by date ``period`` or into hash ``buckets``.

    In both cases the partition count is independent of the row count. Files are sorted by ``order``.
    Large partitions are written by multiple tasks, unless ``single_files`` forces one per bucket.
    If ``key`` is set, rows are stored with a ``version`` and reads return the latest row per key.
    """

    column: str
    period: str | None = None
    buckets: int | None = None
    order: Sequence[str] = ()
    single_files: bool = False
    key: Sequence[str] = ()

    def partition_of(self, df: DataFrame) -> Column:
        """Return each row's hash bucket, or its period as a number like 202401 (0 for null dates)."""
        if self.period is None:
            # This matches Spark's shuffle hash, so each bucket maps to one shuffle partition.
            return pmod(F.hash(self.column), lit(self.buckets))
        date = as_date(df, self.column)
        month = year(date) * 100 + F.month(date)
        periods = {"year": year(date), "month": month, "day": month * 100 + day(date)}
        return coalesce(periods[self.period], lit(0))

    def group(self, df: DataFrame, in_place: bool = False) -> DataFrame:
        """Add the partition column and shuffle to co-locate each partition's rows.

        ``in_place`` skips the shuffle, so each task writes one file per month or year it holds.
        Daily and bucketed layouts are always shuffled, as they would produce too many files.
        """
        with_partition = df.withColumn(_PARTITION_COLUMN, self.partition_of(df))
        if self.single_files:
            return with_partition.repartition(self.buckets, self.column)
        if in_place and self.period in ("month", "year"):
            return with_partition
        return with_partition.hint("rebalance", _PARTITION_COLUMN)


def is_partitioned_table(spark: SparkSession, path: str) -> bool:
    """Return whether a ``PartitionedTable`` exists at ``path``."""
    return not is_file(spark, path) and bool(
        read_text(spark, f"{path}/{_METADATA_FILE}")
    )


def read_table(spark: SparkSession, path: str, description: str) -> DataFrame:
    """Read a ``PartitionedTable``, which may be empty, or any other Parquet table."""
    if is_partitioned_table(spark, path):
        return PartitionedTable.open(spark, path).read()
    return read_parquet(spark, path, description)


@dataclass(frozen=True)
class PartitionedTable:
    """A partitioned Parquet table. Rows with the same key must map to the same partition."""

    spark: SparkSession
    path: str
    schema: StructType
    layout: PartitionLayout

    @classmethod
    def create(
        cls, df: DataFrame, path: str, layout: PartitionLayout, balanced: bool = False
    ) -> "PartitionedTable":
        """Write ``df`` as a new table, overwriting any existing data at ``path``.

        If an upstream shuffle has just ``balanced`` the rows, monthly and yearly layouts skip theirs.
        """
        table = cls(df.sparkSession, path, df.schema, layout)
        table._write(layout.group(df, in_place=balanced), path)
        table._describe()
        return table

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "PartitionedTable":
        """Open the table at ``path`` using the schema and layout stored in its metadata."""
        text = read_text(spark, f"{path}/{_METADATA_FILE}")
        if not text:
            raise FileNotFoundError(f"No stored table at {path}")
        metadata = json.loads(text)
        return cls(
            spark,
            path,
            StructType.fromJson(metadata["schema"]),
            PartitionLayout(**metadata["layout"]),
        )

    @classmethod
    def open_or_start(
        cls,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        layout: PartitionLayout,
    ) -> "PartitionedTable":
        """Open the table at ``path`` or create an empty one. Raise if ``path`` holds other data."""
        if is_partitioned_table(spark, path):
            return cls.open(spark, path)
        data_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        versioned_schema = StructType(list(data_schema)).add(_VERSION, "long")
        table = cls(
            spark, path, versioned_schema if layout.key else data_schema, layout
        )
        if exists(spark, path) and list_visible_names(spark, path):
            raise FileExistsError(
                f"{path} holds data that was not stored as a whole table"
            )
        table._describe()
        return table

    def read(self) -> DataFrame:
        return self._current(self._scan(self.path).drop(_PARTITION_COLUMN))

    def look_up(self, keys: DataFrame) -> DataFrame:
        """Return the rows that match ``keys`` on the layout's column.

        Prunes partitions and, for small key sets, pushes down a filter to skip Parquet pages.
        """
        existing_partitions = self._partitions_in(self.path)
        key_column = self.layout.column
        if not existing_partitions:
            return self._current(self.no_rows())
        distinct_keys = keys.select(
            key_column, self.layout.partition_of(keys)
        ).distinct()
        collected_keys = distinct_keys.limit(_MAX_NAMED_KEYS + 1).toArrow()
        if len(collected_keys) > _MAX_NAMED_KEYS:
            candidates = self._read_partitions(
                existing_partitions & self._partitions_of(keys)
            )
            return self._current(
                candidates.join(keys, key_column, "left_semi").select(
                    *candidates.columns
                )
            )
        key_values, partitions = (
            column.to_pylist() for column in collected_keys.columns
        )
        candidates = self._read_partitions(existing_partitions & set(partitions))
        return self._current(candidates.where(col(key_column).isin(key_values)))

    def no_rows(self) -> DataFrame:
        return self.spark.createDataFrame([], self.schema).limit(0)

    def append(self, df: DataFrame) -> None:
        """Append without reading the table. Replays add duplicates, so readers must deduplicate."""
        self._publish_pending()
        self._write(self._grouped(df), self.path, mode="append")

    def rewrite(
        self,
        updates: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        key: Sequence[str] = (),
    ) -> None:
        """Rewrite the partitions affected by ``updates``, applying ``transform`` to their rows.

        ``transform`` must be idempotent, because a replay applies it to its own output.
        Pass ``key`` only if ``transform`` changes just the rows that match ``updates`` on those
        columns. Other rows may then bypass it and be copied without a shuffle.
        """
        self._publish_pending()
        existing_partitions = self._partitions_in(self.path)
        affected_partitions = (
            existing_partitions and existing_partitions & self._partitions_of(updates)
        )
        existing = self._read_partitions(affected_partitions)
        if key and affected_partitions and not self.layout.single_files:
            candidates, unmatched = split_by_bloom_filter(
                existing, updates.select(*key)
            )
            unchanged = unmatched.withColumn(
                _PARTITION_COLUMN, self.layout.partition_of(unmatched)
            )
            rewritten = self._grouped(transform(candidates)).unionByName(unchanged)
        else:
            rewritten = self._grouped(transform(existing))
        if affected_partitions:
            self._write(rewritten, f"{self.path}/{_PENDING_ROWS_DIR}")
            write_text(
                self.spark,
                f"{self.path}/{_PENDING_PARTITIONS_FILE}",
                json.dumps(sorted(affected_partitions)),
            )
            self._publish_pending()
            delete_folder(self.spark, f"{self.path}/{_PENDING_DIR}")
        else:
            self._write(rewritten, self.path, scope="dynamic")

    def upsert(self, df: DataFrame, compact: bool = False) -> None:
        """Append new row versions. With ``compact``, drop older versions in affected partitions."""
        if not self.layout.key:
            raise ValueError(f"{self.path} was stored without a key; start a new table")
        updates = df.withColumn(_VERSION, lit(time.time_ns()))
        if compact:
            self.rewrite(
                updates, lambda existing: self._newest(existing.unionByName(updates))
            )
        else:
            self.append(updates)

    def add_distinct(self, df: DataFrame) -> None:
        """Insert the rows that are not already in the table."""
        self.rewrite(df, lambda existing: existing.unionByName(df).distinct())

    def replace_keys(self, keys: DataFrame, df: DataFrame) -> None:
        """Delete the existing rows that match ``keys`` on all its columns, then insert ``df``."""
        join_key = keys.columns
        self.rewrite(
            keys,
            lambda existing: existing.join(keys, join_key, "left_anti").unionByName(df),
            join_key,
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        value_struct = struct(*df.drop(*self.layout.key).columns)
        latest = df.groupBy(*self.layout.key).agg(
            max_by(value_struct, _VERSION).alias("newest")
        )
        return latest.select(*self.layout.key, "newest.*").select(*self.schema.names)

    def _current(self, df: DataFrame) -> DataFrame:
        if self._pending_partitions():
            raise RuntimeError(
                f"{self.path} is half changed; let its job finish, or run it again"
            )
        return self._newest(df).drop(_VERSION) if self.layout.key else df

    def _pending_partitions(self) -> set[int]:
        return set(
            json.loads(
                read_text(self.spark, f"{self.path}/{_PENDING_PARTITIONS_FILE}") or "[]"
            )
        )

    def _publish_pending(self) -> None:
        """Commit staged data: overwrite each partition with one staged file, then move in the rest.

        Repeating the overwrite would delete files already moved, so a marker file records that step.
        """
        affected_partitions = self._pending_partitions()
        if not affected_partitions:
            return
        staging_path = f"{self.path}/{_PENDING_ROWS_DIR}"
        folders = {
            part: f"{staging_path}/{_PARTITION_COLUMN}={part}"
            for part in self._partitions_in(staging_path)
        }
        staged = {
            part: sorted(list_visible_names(self.spark, folder))
            for part, folder in folders.items()
        }
        if not exists(self.spark, f"{self.path}/{_OVERWRITTEN_MARKER}"):
            last_files = (
                f"{folders[part]}/{names[-1]}" for part, names in staged.items()
            )
            self._write(
                self._scan(staging_path, *last_files), self.path, scope="dynamic"
            )
            # Dynamic overwrite skips partitions with no remaining rows, so clear them explicitly.
            for empty_partition in affected_partitions - set(staged):
                self.no_rows().write.parquet(
                    self._folder(empty_partition), mode="overwrite"
                )
            write_text(self.spark, f"{self.path}/{_OVERWRITTEN_MARKER}", "")
        for part, names in staged.items():
            move_files(self.spark, names[:-1], folders[part], self._folder(part))
        write_text(self.spark, f"{self.path}/{_PENDING_PARTITIONS_FILE}", "")

    def _describe(self) -> None:
        metadata = {"layout": asdict(self.layout), "schema": self.schema.jsonValue()}
        write_text(self.spark, f"{self.path}/{_METADATA_FILE}", json.dumps(metadata))

    def _scan(self, path: str, *files: str) -> DataFrame:
        read_schema = StructType(list(self.schema)).add(_PARTITION_COLUMN, "integer")
        reader = self.spark.read.schema(read_schema)
        return (
            reader.option("basePath", path).parquet(*files)
            if files
            else reader.parquet(path)
        )

    def _folder(self, partition: int) -> str:
        return f"{self.path}/{_PARTITION_COLUMN}={partition}"

    def _read_partitions(self, partitions: set[int]) -> DataFrame:
        """Read the given partitions by path to avoid listing the files of the whole table."""
        if not partitions:
            return self.no_rows()
        return self.spark.read.schema(self.schema).parquet(
            *map(self._folder, sorted(partitions))
        )

    def _partitions_in(self, path: str) -> set[int]:
        return {
            int(name.removeprefix(f"{_PARTITION_COLUMN}="))
            for name in list_visible_names(self.spark, path)
        }

    def _partitions_of(self, df: DataFrame) -> set[int]:
        return set(df.agg(collect_set(self.layout.partition_of(df))).first()[0])

    def _grouped(self, df: DataFrame) -> DataFrame:
        return self.layout.group(df.select(*self.schema.names))

    def _write(
        self, df: DataFrame, path: str, mode: str = "overwrite", scope: str = "static"
    ) -> None:
        writer = parquet_writer(
            df.sortWithinPartitions(_PARTITION_COLUMN, *self.layout.order)
        )
        if self.layout.period:
            # Date partitions are rewritten on every correction, so optimize for file size.
            writer = writer.option("compression", "zstd")
        writer.partitionBy(_PARTITION_COLUMN).save(
            path, mode=mode, partitionOverwriteMode=scope
        )
