"""Scale the partition count with input size to keep task sizes bounded."""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tickloom.sources.filesystem import total_bytes

# Rows expand to roughly ten times their compressed size during a sort or aggregation.
TASK_BYTES = 16 * 1024 * 1024

_SHUFFLED_PER_STORED_BYTE = 2
_MAX_SHUFFLE_PARTITIONS = 100_000

_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_SIZE_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)


def _get_task_size_settings(spark: SparkSession, size: int) -> dict[str, int]:
    if size <= TASK_BYTES:
        return {}
    overrides = {
        key: TASK_BYTES for key in _SIZE_SETTINGS if spark.conf.get(key, None) is None
    }
    num_partitions = min(
        math.ceil(_SHUFFLED_PER_STORED_BYTE * size / TASK_BYTES),
        _MAX_SHUFFLE_PARTITIONS,
    )
    if num_partitions > int(spark.conf.get(_PARTITIONS_SETTING)):
        overrides[_PARTITIONS_SETTING] = num_partitions
    return overrides


@contextmanager
def bounded_tasks(spark: SparkSession, *paths: str) -> Iterator[None]:
    """Temporarily tune scan and shuffle partitioning for the size of the data at ``paths``.

    Unlike ``repartition``, this allows map-side aggregation of hot keys before the shuffle.
    Explicitly configured partition sizes and a higher shuffle partition count are preserved. The
    overrides also affect the session's other threads until the settings are restored on exit.
    """
    overrides = _get_task_size_settings(
        spark, sum(total_bytes(spark, path) for path in paths)
    )
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
