"""Seeded sampling for random forests: bin threshold rows, bootstrap samples and feature subsets.

All sampling uses the JVM samplers, seeded as in MLlib, so a given seed produces the same forest in
both implementations. PySpark's samplers use different random number generators.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id

from tickloom.numpy_tasks import as_matrix

_SAMPLE_CHUNK_SIZE = 65_536


def _create_rng(spark: SparkSession, seed: int):
    return spark._jvm.org.apache.spark.util.random.XORShiftRandom(seed)


def sample_for_thresholds(df: DataFrame, fraction: float, seed: int) -> np.ndarray:
    """Collect about ``fraction`` of the rows to the driver. The caller must bound the sample size."""
    spark = df.sparkSession
    if fraction < 1:
        sampled_rdd = df._jdf.javaRDD().sample(
            False, fraction, _create_rng(spark, seed).nextInt()
        )
        df = DataFrame(
            spark._jsparkSession.createDataFrame(sampled_rdd, df._jdf.schema()), spark
        )
    return as_matrix(df.toArrow())


def draw_bootstrap_samples(
    spark: SparkSession, num_shards: int, indices_per_shard: int, seed: int
) -> DataFrame:
    """Sample with replacement from at least ``indices_per_shard`` zero-based indices per ``shard``.

    The ``drawn`` column holds the low byte of each sampled index, in order. This is enough to
    recover the full indices, as the probability of skipping 255 consecutive ones is only exp(-255).
    """
    jvm, jsc = spark._jvm, spark._jsc
    encoders = jvm.org.apache.spark.sql.Encoders
    low_bytes = jvm.scala.Predef.wrapByteArray(
        bytes(range(256)) * (_SAMPLE_CHUNK_SIZE // 256)
    ).toIndexedSeq()
    chunk_rdd = (
        jsc.sc().parallelize(low_bytes, 1, encoders.scalaByte().clsTag()).toJavaRDD()
    )
    # Only sampleByKey seeds each partition by its index, so give all values the same key.
    keys = jvm.java.util.Collections.nCopies(
        num_shards * math.ceil(indices_per_shard / _SAMPLE_CHUNK_SIZE), 0
    )
    keyed_rdd = jsc.parallelize(keys, num_shards).cartesian(chunk_rdd)
    sampled_rdd = keyed_rdd.sampleByKey(True, {0: 1.0}, seed + 1).values().rdd().glom()
    samples_df = DataFrame(
        spark._jsparkSession.createDataset(sampled_rdd, encoders.BINARY()).toDF(), spark
    )
    return samples_df.select(
        spark_partition_id().alias("shard"), col("value").alias("drawn")
    )


def generate_feature_subsets(
    spark: SparkSession, num_features: int, num_trees: int, seed: int
) -> Iterator[list[int]]:
    """Yield a reservoir sample of candidate features per node. A single-tree forest uses them all."""
    subset_size = num_features if num_trees == 1 else math.ceil(math.sqrt(num_features))
    seed_rng = spark._jvm.java.util.Random(seed)
    rng = _create_rng(spark, seed)
    while True:
        rng.setSeed(seed_rng.nextLong())
        subset = list(range(subset_size))
        for candidate in range(subset_size, num_features):
            if (index := int(rng.nextDouble() * (candidate + 1))) < subset_size:
                subset[index] = candidate
        yield subset


def get_tree_queue_order(spark: SparkSession, tree_ids: Iterable[int]) -> list[int]:
    """Return tree IDs in Scala map order, the order in which nodes queue for feature subsets."""
    scala_map = spark._jvm.PythonUtils.toScalaMap(dict.fromkeys(sorted(tree_ids), 0))
    return [int(tree_id) for tree_id in scala_map.keysIterator().mkString(" ").split()]
