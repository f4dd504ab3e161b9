"""An exact self-join of signatures by Hamming distance, using multi-index hashing.

A signature is ``chunks`` chunks of ``width`` one-byte symbols. Two signatures that differ in fewer
than ``chunks * (errors + 1)`` symbols have, by the pigeonhole principle, a chunk with at most
``errors`` differences. Masking every combination of that many symbols in every chunk therefore
gives them a common join key (Norouzi, Punjani and Fleet, 2012).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    overlay,
    substring,
    xxhash64,
)

from tickloom.llm.components import connected_components
from tickloom.llm.group_links import BLOCK_ROWS, find_spanning_edges
from tickloom.llm.joins import broadcast_if_small
from tickloom.sources.scratch import materialize

# A task aggregates this many keys in memory. Once at _MAX_TASKS, tasks get more keys and spill.
_KEYS_PER_TASK, _MAX_TASKS = 1_000_000, 200_000


@dataclass(frozen=True)
class MultiIndex:
    """Signature layout. The default has 126 symbols and finds all pairs within distance 35."""

    chunks: int = 18
    width: int = 7
    errors: int = 1

    def __post_init__(self):
        if self.chunks < 1 or not 0 <= self.errors < self.width:
            raise ValueError(
                "An index needs a chunk, and fewer errors than a chunk has symbols"
            )

    @property
    def symbols(self) -> int:
        return self.chunks * self.width

    @property
    def radius(self) -> int:
        return self.chunks * (self.errors + 1) - 1

    def within_radius(
        self, left: Sequence[bytes], right: Sequence[bytes]
    ) -> np.ndarray:
        rows = np.frombuffer(b"".join(left), np.uint8).reshape(len(left), 1, -1)
        columns = np.frombuffer(b"".join(right), np.uint8).reshape(1, len(right), -1)
        return (rows != columns).sum(axis=2, dtype=np.uint16) <= self.radius


def _explode_chunk_keys(
    signatures: DataFrame, index: MultiIndex, n_errors: int
) -> DataFrame:
    """Return a row per signature, chunk and mask of ``n_errors`` symbols, keyed by ``group``."""
    mask_positions = [
        list(combo) for combo in combinations(range(1, index.width + 1), n_errors)
    ]
    masked = col("chunk")
    for i in range(n_errors):
        masked = overlay(masked, lit(b"\0"), col("blanks")[i])
    starts = lit(list(range(1, index.symbols + 1, index.width)))
    return (
        signatures.withColumn("start", explode(starts))
        .withColumn("chunk", substring("signature", col("start"), index.width))
        .withColumn("blanks", explode(lit(mask_positions).cast("array<array<int>>")))
        .withColumn("group", xxhash64("start", "blanks", masked))
    )


def find_hamming_clusters(
    signatures: DataFrame,
    index: MultiIndex = MultiIndex(),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the connected components of all signature pairs within the index's radius.

    ``signatures`` is a materialized table with a unique ``id`` and a binary ``signature``; see
    ``connected_components`` for the output. Chunks are probed for exact matches first, then with
    increasing error counts. Each probe checks only buckets that still span multiple clusters, so
    near-duplicates are not compared again for every key they share.
    """
    n_signatures = signatures.count()
    parallelism = signatures.sparkSession.sparkContext.defaultParallelism
    clusters = signatures.select("id", col("id").alias("root")).limit(0)
    items = signatures.select("id", col("signature").alias("item"))
    for n_errors in range(index.errors + 1):
        n_keys = n_signatures * index.chunks * comb(index.width, n_errors)
        repartitioned = signatures.repartition(
            max(parallelism, min(n_keys // _KEYS_PER_TASK, _MAX_TASKS)), "id"
        )
        labelled = repartitioned.join(broadcast_if_small(clusters), "id", "left")
        cluster = coalesce("root", "id")
        buckets = _explode_chunk_keys(labelled, index, n_errors).groupBy("group")
        mixed_buckets = buckets.agg(
            (F.min(cluster) != F.max(cluster)).alias("mixed")
        ).where("mixed")
        candidate_buckets = broadcast_if_small(
            materialize(mixed_buckets.select("group"), "mixed-buckets")
        )
        keys = _explode_chunk_keys(repartitioned, index, n_errors).select("group", "id")
        members = keys.join(candidate_buckets, "group", "left_semi").join(items, "id")
        edges = find_spanning_edges(members, index.within_radius, block_rows)
        clusters = connected_components(edges.union(clusters))
    return clusters
