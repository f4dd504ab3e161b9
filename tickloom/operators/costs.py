"""Cost estimates for jobs and instance usage, and runtime comparisons across configurations."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    min_by,
    struct,
    try_divide,
    try_element_at,
    when,
)

from tickloom.functions.numeric import finite
from tickloom.operators.ordered import exact_medians
from tickloom.operators.run_reports import run_outcome
from tickloom.settings import HOURLY_RATES_USD

DEFAULT_INSTANCE = "t3_large"
_DEFAULT_RATE = HOURLY_RATES_USD[DEFAULT_INSTANCE]


def runtime_cost(seconds: Column, hourly_rate: float = _DEFAULT_RATE) -> Column:
    """Return the cost in USD of running one instance for ``seconds``."""
    return seconds / 3600 * hourly_rate


def fleet_cost(
    usage: DataFrame, rates: Mapping[str, float] = HOURLY_RATES_USD
) -> DataFrame:
    """Compute each usage record's cost. Unpriced records are kept, with the reason in ``status``."""
    rate_map = map_from_arrays(lit(list(rates)), lit(list(map(float, rates.values()))))
    distinct_usage = usage.select(
        "usage_id",
        "run_id",
        coalesce("instance_type", lit(DEFAULT_INSTANCE)).alias("instance_type"),
        coalesce("instances", lit(1)).alias("instances"),
        finite("hours").alias("hours"),
    ).distinct()
    rate = try_element_at(rate_map, col("instance_type"))
    status = when(rate.isNull(), "unknown_instance").when(
        isnull("hours"), "missing_hours"
    )
    return distinct_usage.withColumns(
        {
            "hourly_rate_usd": rate,
            "cost_usd": col("hours") * rate * col("instances"),
            "status": status.otherwise("ok"),
        }
    )


def attribute_costs(usage_costs: DataFrame, runs: DataFrame) -> DataFrame:
    """Aggregate usage costs by run outcome, model and universe size."""
    # Pre-aggregate per run to avoid join skew from high-usage runs and null run IDs.
    run_costs = usage_costs.groupBy("run_id").agg(
        count("*").alias("rentals"),
        count_if(isnull("cost_usd")).alias("unpriced_rentals"),
        F.sum("cost_usd").alias("cost_usd"),
    )
    run_attributes = runs.select(
        "run_id", run_outcome().alias("run_outcome"), "experiment_model", "ticker_limit"
    )
    outcome = coalesce("run_outcome", lit("no_run")).alias("outcome")
    return (
        run_costs.join(run_attributes, "run_id", "left")
        .groupBy(outcome, "experiment_model", "ticker_limit")
        .agg(
            count("run_outcome").alias("runs"),
            F.sum("rentals").alias("rentals"),
            F.sum("unpriced_rentals").alias("unpriced_rentals"),
            coalesce(F.sum("cost_usd"), lit(0.0)).alias("cost_usd"),
        )
    )


def runtime_by_engine(
    timings: DataFrame, hourly_rate: float = _DEFAULT_RATE
) -> DataFrame:
    """Compute the feature job's mean runtime and estimated cost per engine and universe size."""
    seconds = finite("runtime_seconds")
    return (
        timings.where(isnotnull("engine") & isnotnull("ticker_count"))
        .groupBy("engine", "ticker_count")
        .agg(
            count(seconds).alias("timings"),
            avg(seconds).alias("mean_runtime_seconds"),
            avg(runtime_cost(seconds, hourly_rate)).alias("mean_cost_usd"),
            F.sum(runtime_cost(seconds, hourly_rate)).alias("total_cost_usd"),
        )
    )


def best_partition_count(timings: DataFrame) -> DataFrame:
    """Compute the median runtime per partition count and flag the fastest for each workload.

    ``speedup`` is relative to the workload's lowest partition count.
    """
    workload_keys = ["engine", "ticker_count"]
    valid_timings = timings.dropna(subset=[*workload_keys, "partitions"]).where(
        finite("runtime_seconds") > 0
    )
    medians = exact_medians(
        valid_timings, [*workload_keys, "partitions"], "runtime_seconds"
    )
    workload_stats = medians.groupBy(*workload_keys).agg(
        min_by("median", "partitions").alias("at_fewest"),
        min_by("partitions", struct("median", "partitions")).alias("fastest"),
    )
    return medians.join(workload_stats, workload_keys).select(
        *workload_keys,
        "partitions",
        col("samples").alias("timings"),
        col("median").alias("median_seconds"),
        try_divide("at_fewest", "median").alias("speedup"),
        (col("partitions") == col("fastest")).alias("is_best"),
    )
