"""Materialization and caching of intermediate results, resilient to executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tickloom.sources.tables import parquet_writer


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="tickloom-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """An unused path under ``spark.checkpoint.dir``. Only a local session may leave that unset."""
    return f"{_get_scratch_root(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(
    frame: DataFrame, label: str, partition_by: str | None = None, **writer_options: str
) -> DataFrame:
    """Write ``frame`` to shared scratch storage and read it back to truncate its lineage."""
    path = scratch_folder(frame.sparkSession, label)
    parquet_writer(frame).save(path, partitionBy=partition_by, **writer_options)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` for multiple actions and unpersist it on exit. Lost blocks are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
