"""Jobs that incrementally update the stored bar table from the price feed."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tickloom.concurrency import run_concurrently
from tickloom.operators import updates as rules
from tickloom.plans.ingest import read_bars, read_usable_bars
from tickloom.plans.outputs import get_sidecar_path
from tickloom.schemas import BAR_KEY, BARS_SCHEMA
from tickloom.settings import Settings, StorageSettings
from tickloom.sources.partitioned import PartitionLayout, PartitionedTable
from tickloom.sources.tables import read_parquet, overwrite_parquet

_VERSIONED_BARS_SCHEMA = f"{BARS_SCHEMA}, update_id bigint, fetched_at timestamp"


def bar_layout(storage: StorageSettings) -> PartitionLayout:
    """Return a date-partitioned layout, so daily loads do not rewrite older partitions."""
    return PartitionLayout("date", period=storage.period, order=("date", "ticker"))


@dataclass(frozen=True)
class BarStore:
    """A table with the latest version of each bar, plus a sidecar table of rejected updates."""

    bars: PartitionedTable
    rejected: PartitionedTable

    @classmethod
    def at(cls, spark: SparkSession, path: str, storage: StorageSettings) -> "BarStore":
        """Open the store at ``path``, or initialize an empty one if it does not exist."""
        bars_spec = f"{_VERSIONED_BARS_SCHEMA}, change string", bar_layout(storage)
        rejected_spec = f"{_VERSIONED_BARS_SCHEMA}, missing string", PartitionLayout(
            "fetched_at", storage.period
        )
        return cls(
            PartitionedTable.open_or_start(spark, path, *bars_spec),
            PartitionedTable.open_or_start(
                spark, get_sidecar_path(path, "rejected"), *rejected_spec
            ),
        )

    def apply(self, updates: DataFrame) -> None:
        """Upsert a batch of updates. This is idempotent and independent of batch order."""
        valid_df = rules.filter_usable_updates(updates)
        run_concurrently(
            self.bars.spark,
            lambda: self.bars.rewrite(
                valid_df,
                lambda existing_df: rules.merge_updates(existing_df, valid_df),
                BAR_KEY,
            ),
            lambda: self.rejected.add_distinct(rules.filter_rejected_updates(updates)),
        )


def store_history(
    spark: SparkSession, prices: str, table: str, settings: Settings = Settings()
) -> DataFrame:
    """Overwrite the stored bar table with cleaned bars from the raw prices."""
    history = rules.to_initial_versions(read_bars(spark, prices, table)).withColumn(
        "change", lit("kept")
    )
    layout = bar_layout(settings.storage)
    return PartitionedTable.create(history, table, layout, balanced=True).read()


def merge_updates(
    spark: SparkSession, updates: str, table: str, settings: Settings = Settings()
) -> DataFrame:
    """Upsert new and corrected bars into the bar table, rewriting only the affected partitions.

    Updates missing a date, a ticker or a finite close are written to ``<table>.rejected``.
    """
    updates_df = read_parquet(spark, updates, "price updates")
    store = BarStore.at(spark, table, settings.storage)
    store.apply(updates_df)
    return store.bars.read()


def write_revision_history(
    spark: SparkSession, prices: str, updates: str, output: str
) -> DataFrame:
    """Overwrite ``output`` with the full revision history of the bars affected by the feed."""
    raw_bars = read_usable_bars(spark, prices, output)
    valid_updates = rules.filter_usable_updates(
        read_parquet(spark, updates, "price updates")
    )
    return overwrite_parquet(
        rules.build_revision_history(raw_bars, valid_updates), output
    )
