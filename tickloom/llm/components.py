"""Compute connected components from an edge list."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    greatest,
    least,
    xxhash64,
)

from tickloom.sources.scratch import materialize

EDGE_SCHEMA = "id long, root long"

# Maximum number of edges that a task merges in memory at a time.
MAX_EDGES_PER_TASK = 500_000


class UnionFind:
    """Reduces buffered edges to one per node, pointing to the smallest node in its component."""

    def __init__(self):
        self._links = [np.zeros((2, 0), np.int64)]
        self._added = 0

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        self._links.append(np.array([left, right]))
        self._added += len(left)

    def is_full(self) -> bool:
        return self._added >= MAX_EDGES_PER_TASK

    def drain(self) -> tuple[np.ndarray, np.ndarray]:
        """Return all non-root nodes with their roots, and clear the buffer."""
        nodes, edges = np.unique(
            np.concatenate(self._links, axis=1), return_inverse=True
        )
        del self._links[1:]
        self._added = 0
        parent = np.arange(len(nodes))
        while edges.size:
            np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
            while not np.array_equal(parent, grandparent := parent[parent]):
                parent = grandparent
            edges = parent[edges]
            edges = edges[:, edges[0] != edges[1]]
        roots = nodes[parent]
        return nodes[nodes != roots], roots[nodes != roots]


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    union_find = UnionFind()
    for batch in batches:
        union_find.add(batch["id"].to_numpy(), batch["root"].to_numpy())
    yield pa.record_batch(list(union_find.drain()), names=["id", "root"])


def _find_min_neighbours(edges: DataFrame, key_col: str) -> DataFrame:
    """Return each node's smallest neighbour, materialized so Spark can split skewed join keys."""
    min_neighbours = edges.groupBy(col("id").alias(key_col)).agg(
        F.min("root").alias("lowest")
    )
    return materialize(min_neighbours, "lowest-neighbours")


def _run_star_contraction(edges: DataFrame) -> DataFrame:
    """Run one large-star and one small-star step (Kiveris et al., 2014) on edges with id > root."""
    large_star = edges.join(_find_min_neighbours(edges, "root"), "root", "left")
    large_star = materialize(
        large_star.select("id", coalesce("lowest", "root").alias("root")), "links"
    )
    min_neighbours = _find_min_neighbours(large_star, "id")
    non_min_edges = large_star.join(min_neighbours, "id").where(
        col("root") != col("lowest")
    )
    return (
        non_min_edges.select("root", "lowest")
        .union(min_neighbours)
        .toDF("id", "root")
        .distinct()
    )


def connected_components(
    edges: DataFrame, task_links: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Map each non-root ``id`` to its ``root``, the smallest ID in its component.

    Star contraction takes a logarithmic number of iterations in practice and never collects a
    node's neighbours. Once at most ``task_links`` edges remain, a single task finishes in memory.
    """
    endpoints = greatest("id", "root").alias("id"), least("id", "root").alias("root")
    edges = materialize(
        edges.where(col("id") != col("root")).select(*endpoints), "links"
    )
    prev_fingerprint = None
    while True:
        fingerprint = edges.agg(count("*"), bit_xor(xxhash64("id", "root"))).first()
        if fingerprint == prev_fingerprint:
            return edges
        if fingerprint[0] <= task_links:
            return materialize(
                edges.coalesce(1).mapInArrow(_contract_edges, EDGE_SCHEMA), "components"
            )
        edges = materialize(_run_star_contraction(edges), "links")
        prev_fingerprint = fingerprint
