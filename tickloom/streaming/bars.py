"""Streaming jobs that update bar tables from the live feed and incoming CSV exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickloom.concurrency import run_concurrently
from tickloom.operators.price_files import (
    deduplicate_bars_with_source,
    file_rows,
    skipped_files,
)
from tickloom.plans.outputs import get_sidecar_path
from tickloom.plans.updates import BarStore, bar_layout
from tickloom.schemas import BARS_SCHEMA, PRICE_UPDATES_SCHEMA, TEXT_FILES_SCHEMA
from tickloom.settings import Settings
from tickloom.sources.csv_files import CsvFiles, parse_csv_files, read_csv_folder
from tickloom.sources.filesystem import require_path
from tickloom.sources.folders import Folder
from tickloom.sources.partitioned import PartitionLayout, PartitionedTable
from tickloom.sources.tables import is_parquet
from tickloom.streaming import feeds


def follow_latest_bars(
    spark: SparkSession,
    updates: str,
    table: str,
    checkpoint: str,
    settings: Settings = Settings(),
) -> StreamingQuery:
    """Upsert the price feed into the stored bar table.

    Updates without a date, a ticker or a finite close go to the table ``<table>.rejected``.
    """
    updates_df = feeds.read_feed(spark, updates, PRICE_UPDATES_SCHEMA, settings.stream)
    store = BarStore.at(spark, table, settings.storage)
    return feeds.start(
        updates_df,
        lambda batch_df, _: store.apply(batch_df),
        checkpoint,
        settings.stream,
    )


def follow_price_files(
    spark: SparkSession,
    files: str,
    table: str,
    checkpoint: str,
    settings: Settings = Settings(),
) -> StreamingQuery:
    """Ingest each new CSV export once, deduplicating bars by ticker and date.

    Files that cannot be loaded are listed in the table ``<table>.skipped``.
    """
    require_path(spark, files, "feed")
    bars_table = PartitionedTable.open_or_start(
        spark, table, f"{BARS_SCHEMA}, source_file string", bar_layout(settings.storage)
    )
    skipped_table = PartitionedTable.open_or_start(
        spark,
        get_sidecar_path(table, "skipped"),
        "path string, status string, missing_columns string",
        PartitionLayout("path", buckets=settings.storage.buckets),
    )

    def ingest_exports(exports: CsvFiles) -> None:
        new_bars_df = file_rows(exports)
        run_concurrently(
            spark,
            lambda: bars_table.rewrite(
                new_bars_df,
                lambda existing_df: deduplicate_bars_with_source(
                    existing_df.unionByName(new_bars_df)
                ),
            ),
            lambda: skipped_table.add_distinct(skipped_files(exports)),
        )

    def ingest_folder(folder: Folder) -> None:
        ingest_exports(read_csv_folder(folder))

    def ingest_packed_batch(batch_df: DataFrame, _: int) -> None:
        # Repartition because a batch often has fewer files than there are cores.
        ingest_exports(parse_csv_files(batch_df, spread=True))

    if not is_parquet(files):
        return feeds.watch_folder(
            spark, files, ingest_folder, checkpoint, settings.stream
        )
    packed_files_df = feeds.read_feed(spark, files, TEXT_FILES_SCHEMA, settings.stream)
    return feeds.start(
        packed_files_df, ingest_packed_batch, checkpoint, settings.stream
    )
