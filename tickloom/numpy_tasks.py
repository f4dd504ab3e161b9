"""Helpers for running NumPy code on DataFrame partitions."""

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def register_pickle_by_value(module_name: str) -> None:
    """Register a module so its functions are serialized by value with the tasks that call them.

    Executors then need NumPy and Arrow, but no installed copy of this package.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def as_matrix(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Convert numeric Arrow columns to a 2D float array, with nulls as NaN."""
    return np.array(
        [column.to_numpy(zero_copy_only=False) for column in batch.columns], float
    ).T


def sum_over_partitions(
    df: DataFrame, summarize: Callable[[Iterator[pa.RecordBatch]], np.ndarray]
) -> np.ndarray:
    """Apply ``summarize`` to each partition and sum the resulting fixed-length vectors.

    The aggregation runs in Spark, so the driver collects one vector regardless of partition count.
    """

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        values = summarize(batches)
        yield pa.record_batch({"position": np.arange(len(values)), "value": values})

    partial_results = df.mapInArrow(
        summarize_partition, "position bigint, value double"
    )
    totals = partial_results.groupBy("position").agg(F.sum("value")).collect()
    return np.array([value for _, value in sorted(totals)])


register_pickle_by_value(__name__)
