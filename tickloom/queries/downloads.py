"""Queries on price vendor requests and their wide-format responses."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import vendor
from tickloom.plans import ingest
from tickloom.queries.inputs import (
    download_paths,
    create_output_paths,
    table,
    table_path,
)
from tickloom.sources.scratch import scratch_folder


def resolve_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each download's ordered ticker list from its arguments, ticker files or settings."""
    report_path = scratch_folder(spark, "empty-downloads")
    return ingest.resolve_universe(
        spark, table_path(data_dir, "downloads"), report_path
    )


def ingest_vendor_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot wide-format vendor data into the raw price table, one bar per row and ticker."""
    source_paths = download_paths(data_dir)
    paths = create_output_paths(spark)
    return ingest.ingest_downloads(
        spark, *source_paths, paths.raw_parquet, paths.raw_csv
    )


def audit_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which downloads were rejected and which requested tickers returned no data."""
    requests = table(spark, data_dir, "downloads")
    plans, bars = ingest.reshape_frames(requests, table_path(data_dir, "download_rows"))
    return vendor.audit_downloads(plans, bars)
