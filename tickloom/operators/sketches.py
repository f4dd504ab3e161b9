"""Quantile sketches that avoid a single-task merge bottleneck.

Spark merges all sketches of a group, one per upstream task, in a single task. This module caps
that fan-in. Each merged sketch is converted to weighted points, and all points of a group are then
ranked exactly, in slices if there are many.
"""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode,
    floor,
    from_json,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
)

from tickloom.sources.scratch import materialize

MAX_SKETCHES_SETTING = "spark.tickloom.maxSketchesPerMerge"
_DEFAULT_MAX_SKETCHES = "128"

# Maximum rank error of a sketch point, as a fraction of the rows it represents.
_SKETCH_ERROR_IN_POINTS = 0.25


def sketch_values(
    df: DataFrame, keys: Sequence[str], values: Mapping[str, Column], num_points: int
) -> DataFrame:
    """Compute ``row_count`` and evenly spaced ``quantiles`` per key, ``name`` and task batch."""
    fan_in = int(df.sparkSession.conf.get(MAX_SKETCHES_SETTING, _DEFAULT_MAX_SKETCHES))
    midpoints_json = json.dumps(
        [(index + 0.5) / num_points for index in range(num_points)]
    )
    probs = from_json(lit(midpoints_json), "array<double>")

    def build_sketch(value: Column) -> Column:
        quantiles = percentile_approx(
            value, probs, round(num_points / _SKETCH_ERROR_IN_POINTS)
        )
        return struct(count(value).alias("row_count"), quantiles.alias("quantiles"))

    return (
        df.withColumn("task_batch", floor(spark_partition_id() / fan_in))
        .groupBy(*keys, "task_batch")
        .agg(*(build_sketch(value).alias(name) for name, value in values.items()))
        .unpivot(list(keys), list(values), "name", "summary")
        .select(*keys, "name", "summary.*")
    )


def weighted_points(
    df: DataFrame, keys: Sequence[str], values: Mapping[str, Column], num_points: int
) -> DataFrame:
    """Return quantile points with an integer ``weight`` per key and ``name``. Triggers a Spark job.

    Weights sum to ``num_points`` times the row count. Rank error is at most ``0.75 / num_points``.
    """
    sketches = sketch_values(df, keys, values, num_points).withColumn(
        "value", explode("quantiles")
    )
    weights = sketches.groupBy(*keys, "name", "value").agg(
        F.sum("row_count").alias("weight")
    )
    return materialize(weights, "weighted-points")
