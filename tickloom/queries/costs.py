"""Queries on compute costs and feature job benchmarks."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import costs
from tickloom.plans.reporting import read_archive
from tickloom.queries.inputs import table, table_path


def fleet_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cost of each usage record from its hours, instance count and hourly rate."""
    return costs.fleet_cost(table(spark, data_dir, "instance_usage"))


def run_cost_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute costs by model and universe size, breaking out failed and unknown runs."""
    runs = read_archive(spark, table_path(data_dir, "run_files")).runs
    return costs.attribute_costs(fleet_cost(spark, data_dir), runs)


def runtime_by_engine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the feature job's mean runtime and cost per engine and universe size."""
    return costs.runtime_by_engine(table(spark, data_dir, "benchmark_timings"))


def best_partition_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the fastest partition count and its speedup for each engine and universe size."""
    return costs.best_partition_count(table(spark, data_dir, "benchmark_timings"))
