"""Helpers for reading file feeds as streams and processing their micro-batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from tickloom.settings import StreamSettings
from tickloom.sources.filesystem import is_file, require_path
from tickloom.sources.folders import Folder, list_folder
from tickloom.sources.partitioned import PartitionLayout, PartitionedTable
from tickloom.sources.scratch import materialize

# A foreachBatch callback that takes the micro-batch and its batch ID.
BatchHandler = Callable[[DataFrame, int], None]


def _load_stream(
    spark: SparkSession, reader: DataStreamReader, path: str, pace: StreamSettings
) -> DataFrame:
    require_path(spark, path, "feed")
    if is_file(spark, path):
        # The file source requires a directory or a glob, so use a glob matching only this file.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    # With the default maxFileAge, Spark would ignore new files with timestamps over a week old.
    return reader.load(
        path, maxFilesPerTrigger=pace.files_per_batch, maxFileAge="36500d"
    )


def read_feed(
    spark: SparkSession, path: str, schema: str, pace: StreamSettings
) -> DataFrame:
    """Read the Parquet files arriving at ``path`` as a stream with an explicit schema."""
    return _load_stream(
        spark, spark.readStream.format("parquet").schema(schema), path, pace
    )


def start(
    stream: DataFrame, handle: BatchHandler, checkpoint: str, pace: StreamSettings
) -> StreamingQuery:
    """Start an update-mode query that passes each batch to ``handle``, which must be idempotent."""
    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint
    )
    return writer.foreachBatch(handle).trigger(**trigger).start()


def should_compact(batch_id: int, pace: StreamSettings) -> bool:
    return (batch_id + 1) % pace.batches_per_compaction == 0


def record(
    log_table: PartitionedTable,
    entries_df: DataFrame,
    batch_id: int,
    pace: StreamSettings,
) -> None:
    """Add entries to the log table, periodically compacting and deduplicating their partitions."""
    if should_compact(batch_id, pace):
        log_table.add_distinct(entries_df)
    else:
        log_table.append(entries_df)


def watch_folder(
    spark: SparkSession,
    path: str,
    handle: Callable[[Folder], None],
    checkpoint: str,
    pace: StreamSettings,
) -> StreamingQuery:
    """Poll a directory and pass new files to ``handle``, which must be idempotent.

    Spark's file source skips empty and hidden files, so a rate source triggers the batches instead.
    Each batch lists the directory and anti-joins it against a log of processed files.
    """
    require_path(spark, path, "feed")
    layout = PartitionLayout("path", buckets=1)
    log_table = PartitionedTable.open_or_start(
        spark, f"{checkpoint}/ledger", "path string", layout
    )

    def process_new_files(_: DataFrame, batch_id: int) -> None:
        folder = list_folder(spark, path)
        new_files_df = materialize(
            folder.files.join(log_table.read(), "path", "left_anti"), "landed-files"
        )
        if not new_files_df.isEmpty():
            handle(Folder(folder.root, new_files_df))
            record(log_table, new_files_df.select("path"), batch_id, pace)

    trigger_df = spark.readStream.format("rate-micro-batch").load(
        rowsPerBatch=1, numPartitions=1
    )
    return start(trigger_df, process_new_files, f"{checkpoint}/progress", pace)
