"""Mergeable quantile sketches with logarithmic buckets (DDSketch; Masson, Rim and Lee, 2019).

A sketch is the set of ``bucket, count`` rows for one key. Sketches merge by summing counts, so
Spark partially aggregates them before the shuffle, a hot key is spread across as many reducers as
it has buckets, and the result is independent of the input partitioning.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, lit, log, when

RELATIVE_ERROR = 0.01
_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)

# Far enough below the bucket of the smallest positive double that its value underflows to 0.
_ZERO_BUCKET = -(1 << 20)


def sketch(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Build a sketch per key. Values must be finite and non-negative; nulls are ignored."""
    bucket = when(
        value > 0, ceil(log(value) / math.log(_BUCKET_GROWTH_FACTOR))
    ).otherwise(_ZERO_BUCKET)
    return df.where(value.isNotNull()).groupBy(*keys, bucket.alias("bucket")).count()


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches grouped by ``keys``."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def quantiles(
    sketches: DataFrame, keys: Sequence[str], probs: Mapping[str, float]
) -> DataFrame:
    """Return each key's value ``count`` and named quantiles, accurate to ``RELATIVE_ERROR``."""
    window = Window.partitionBy(*keys)
    cdf = F.sum("count").over(window.orderBy("bucket")) / F.sum("count").over(window)
    bucket_value = F.pow(lit(_BUCKET_GROWTH_FACTOR), col("bucket")) * (
        2 / (1 + _BUCKET_GROWTH_FACTOR)
    )
    quantile_cols = [
        F.min(when(col("reached") >= prob, bucket_value)).alias(name)
        for name, prob in probs.items()
    ]
    with_cdf = sketches.withColumn("reached", cdf)
    return with_cdf.groupBy(*keys).agg(F.sum("count").alias("count"), *quantile_cols)
