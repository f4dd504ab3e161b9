"""Jobs that build, refresh and benchmark the feature table."""

import json
import logging
import math
import time
from dataclasses import asdict
from datetime import UTC, datetime
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickloom.operators import updates as rules
from tickloom.operators.adjustments import adjust_prices
from tickloom.operators.bars import deduplicate_bars, select_first_tickers
from tickloom.operators.costs import DEFAULT_INSTANCE, runtime_cost
from tickloom.operators.features import build_feature_table
from tickloom.plans.ingest import (
    read_bars,
    read_csv_rows,
    read_periods,
    read_usable_bars,
)
from tickloom.plans.updates import BarStore
from tickloom.schemas import BAR_COLUMNS, BAR_KEY
from tickloom.settings import Settings
from tickloom.sources.filesystem import exists, total_bytes
from tickloom.sources.partitioned import PartitionLayout, PartitionedTable, read_table
from tickloom.sources.scratch import materialize
from tickloom.sources.tables import (
    read_parquet,
    overwrite_csv,
    overwrite_parquet,
    create_literal_df,
)
from tickloom.task_sizes import bounded_tasks

log = logging.getLogger(__name__)

_MIN_RAW_BYTES_PER_PARTITION = 512 * 1024
# Each task sorts its bars and then their feature rows, about 25x the compressed input size.
_MAX_RAW_BYTES_PER_PARTITION = 8 * 1024 * 1024
_MAX_DEFAULT_PARTITIONS = 100_000

_TIMINGS = "engine string, ticker_count int, partitions int, rows bigint, runtime_seconds double"


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """Read the feature table, raising an error if it does not exist."""
    return read_table(spark, path, "feature table")


def _build_settings_metadata(
    settings: Settings, adjust: bool = False
) -> dict[str, str]:
    """Build schema metadata for the feature settings, which column names alone do not capture."""
    price_metadata = {"prices": "adjusted"} if adjust else {}
    return {"feature_settings": json.dumps(asdict(settings.features))} | price_metadata


def _default_partitions(spark: SparkSession, source: str) -> int:
    """Choose enough partitions to sort in memory, and at least one per core if input size allows."""
    input_bytes = total_bytes(spark, source)
    partitions_by_cores = min(
        spark.sparkContext.defaultParallelism,
        1 + input_bytes // _MIN_RAW_BYTES_PER_PARTITION,
    )
    partitions_by_size = math.ceil(input_bytes / _MAX_RAW_BYTES_PER_PARTITION)
    return max(partitions_by_cores, min(partitions_by_size, _MAX_DEFAULT_PARTITIONS))


def build_features(
    spark: SparkSession,
    prices: str,
    output: str,
    partitions: int | None = None,
    fallback_csv: str | None = None,
    settings: Settings = Settings(),
    adjust: bool = False,
    by_period: bool = False,
) -> DataFrame:
    """Compute features from the raw prices and overwrite the feature table.

    ``settings.features`` sets the windows, lags and horizon. The CSV files at ``fallback_csv``
    are read only if ``prices`` does not exist, not if it is invalid. ``adjust`` first adjusts the
    prices for splits and dividends.

    Rows are hash-partitioned by ticker into ``partitions`` files, sorted by ticker and date. The
    task that computes a partition's windows also writes it, so the write adds no shuffle. For a
    table that will be refreshed, set ``by_period`` to partition by date period like the bar table,
    so that new bars do not rewrite older partitions.
    """
    if partitions is not None and partitions < 1:
        raise ValueError(f"The number of partitions must be positive, not {partitions}")
    if exists(spark, prices) or fallback_csv is None:
        source = prices
        bars = read_bars(spark, prices, output)
    elif exists(spark, fallback_csv):
        log.warning(
            "No raw prices at %s; reading the CSV files at %s", prices, fallback_csv
        )
        source = fallback_csv
        bars = deduplicate_bars(read_csv_rows(spark, fallback_csv, output))
    else:
        raise FileNotFoundError(f"No raw prices at {prices} or {fallback_csv}")
    num_buckets = partitions or _default_partitions(spark, source)
    bars = bars.repartition(num_buckets, "ticker")
    features = build_feature_table(
        adjust_prices(bars) if adjust else bars, settings.features
    )
    features = features.withMetadata(
        "label", _build_settings_metadata(settings, adjust)
    )
    features = features.withMetadata("future_return", read_periods(spark, source))
    if by_period:
        layout = PartitionLayout(
            "date", period=settings.storage.period, order=("ticker", "date")
        )
    else:
        layout = PartitionLayout(
            "ticker", buckets=num_buckets, order=("ticker", "date"), single_files=True
        )
    with bounded_tasks(spark, source):
        return PartitionedTable.create(features, output, layout, balanced=True).read()


def refresh_features(
    spark: SparkSession,
    updates: str,
    bar_table: str,
    features: str,
    settings: Settings = Settings(),
) -> DataFrame:
    """Upsert updates into the bar table and recompute the affected feature rows.

    Only partitions with affected rows are rewritten. These rows are derived from the update feed
    rather than from changes to the bar table, so rerunning an interrupted refresh completes it.
    """
    stored_bars, feature_table = (
        PartitionedTable.open(spark, path) for path in (bar_table, features)
    )
    if (
        stored_metadata := feature_table.schema["label"].metadata
    ) != _build_settings_metadata(settings):
        raise ValueError(f"{features} was built with other settings: {stored_metadata}")
    updates_df = read_parquet(spark, updates, "price updates")
    BarStore.at(spark, bar_table, settings.storage).apply(updates_df)
    bars = stored_bars.read().select(*BAR_COLUMNS)
    input_bars = rules.bars_near_updates(
        bars, rules.filter_usable_updates(updates_df), settings.features
    )
    recomputed = build_feature_table(
        input_bars, settings.features, extra=["is_stale"]
    ).where("is_stale")
    feature_table.replace_keys(
        input_bars.where("is_stale").select(*BAR_KEY), recomputed.drop("is_stale")
    )
    return feature_table.read()


def build_features_as_of(
    spark: SparkSession,
    prices: str,
    updates: str,
    instant: datetime,
    output: str,
    settings: Settings = Settings(),
) -> DataFrame:
    """Overwrite a feature table with point-in-time features as of ``instant``.

    Updates fetched later are ignored, and stored bars are not modified. A naive ``instant`` is
    treated as UTC.
    """
    instant = instant if instant.tzinfo else instant.replace(tzinfo=UTC)
    updates_df = read_parquet(spark, updates, "price updates").where(
        col("fetched_at") <= instant
    )
    history = rules.to_initial_versions(read_bars(spark, prices, output))
    snapshot = rules.upsert_versions(history, rules.filter_usable_updates(updates_df))
    return overwrite_parquet(build_feature_table(snapshot, settings.features), output)


def scaling_sweep(
    spark: SparkSession,
    prices: str,
    output: str,
    report: str,
    settings: Settings = Settings(),
) -> DataFrame:
    """Benchmark the feature job's runtime and cost for each universe size and partition count.

    ``settings.sweep`` sets both lists. Each combination writes its features to its own directory
    under ``output``. The bars are cleaned once up front, so timings cover only computing and
    writing the features.
    """
    sweep = settings.sweep
    usable_bars = read_usable_bars(spark, prices, output)
    universe_bars = materialize(
        select_first_tickers(usable_bars, max(sweep.ticker_counts)), "sweep-bars"
    )
    if universe_bars.isEmpty():
        raise ValueError(f"No usable bars at {prices}")
    timings = []
    for ticker_count, partitions in product(
        sweep.ticker_counts, sweep.partition_counts
    ):
        bars = universe_bars.where(col("ticker_rank") <= ticker_count).repartition(
            partitions, "ticker"
        )
        features = build_feature_table(bars, settings.features)
        start_time = time.perf_counter()
        saved_features = overwrite_parquet(
            features, f"{output}/tickers_{ticker_count}_partitions_{partitions}"
        )
        runtime_seconds = time.perf_counter() - start_time
        timings.append(
            ("spark", ticker_count, partitions, saved_features.count(), runtime_seconds)
        )
    cost = runtime_cost(col("runtime_seconds"), settings.hourly_rates[DEFAULT_INSTANCE])
    report_df = create_literal_df(spark, timings, _TIMINGS).withColumn(
        "estimated_t3_large_cost_usd", cost
    )
    return overwrite_csv(report_df, report)
