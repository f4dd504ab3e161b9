"""Encode a forest's training rows as compact blocks and aggregate their label counts per node.

Each row is encoded as one byte (a ``cell``) per feature: ``2 * bin + label``. A block also stores
how many times each tree sampled each row (its ``draws``). Tasks process one block at a time.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tickloom.models.forest_samples import draw_bootstrap_samples
from tickloom.numpy_tasks import as_matrix, register_pickle_by_value

# Small enough for one tree's working arrays to fit in a CPU core's cache.
BLOCK_ROWS = 16_384


class Routes(NamedTuple):
    """Lookup tables that route rows to a tree's active nodes and list their candidate features.

    For ``depth`` steps, a row moves from its node to ``targets[node, cell of inputs[node]]``. It is
    then counted in histogram slot ``slots[node]``, once per feature in ``candidates[:, slot]``.
    The last slot collects the rows of all inactive nodes.
    """

    depth: int
    inputs: np.ndarray
    targets: np.ndarray
    slots: np.ndarray
    candidates: np.ndarray


def _group_by_block(
    chunks: Iterable[tuple[np.ndarray, np.ndarray]],
) -> Iterator[tuple[int, np.ndarray]]:
    """Group ``(block_ids, values)`` chunks by block ID. Each block's values must be contiguous."""

    def split_chunks() -> Iterator[tuple[int, np.ndarray]]:
        for block_ids, values in chunks:
            boundaries = np.flatnonzero(block_ids[1:] != block_ids[:-1]) + 1
            yield from zip(
                [*block_ids[:1], *block_ids[boundaries]], np.split(values, boundaries)
            )

    for block_id, group in groupby(split_chunks(), itemgetter(0)):
        yield int(block_id), np.concatenate([values for _, values in group])


def _build_keyed_batch(key: int, payload: bytes, *names: str) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array([key], pa.int32()), pa.array([payload])], names=list(names)
    )


def _build_cell_blocks(
    train_df: DataFrame, thresholds: Sequence[np.ndarray], num_shards: int
) -> DataFrame:
    def encode_cells(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        row_offset = 0
        for batch in batches:
            *features, labels, shard_ids = as_matrix(batch).T
            if not np.isin(labels, (0, 1)).all():
                raise ValueError("A forest's labels must be 0 or 1")
            bins = np.column_stack(list(map(np.searchsorted, thresholds, features)))
            block_ids = np.arange(
                row_offset, row_offset + len(batch)
            ) // BLOCK_ROWS * num_shards + shard_ids.astype(int)
            yield block_ids, (2 * bins + labels[:, None]).astype(np.uint8)
            row_offset += len(batch)

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, cells in _group_by_block(encode_cells(batches)):
            yield _build_keyed_batch(block_id, cells.tobytes(), "block", "cells")

    return train_df.select("*", spark_partition_id()).mapInArrow(
        serialize_blocks, "block int, cells binary"
    )


def _build_bootstrap_blocks(
    train_df: DataFrame, trees: int, seed: int, num_shards: int
) -> DataFrame:
    """Build bootstrap counts per block. Within a shard, a sample index is ``row * trees + tree``."""
    shard_sizes_df = train_df.groupBy(spark_partition_id()).count()
    indices_per_shard = shard_sizes_df.agg(F.max("count")).first()[0] * trees
    indices_per_block = BLOCK_ROWS * trees

    def decode_indices(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for shard_id, encoded_indices in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            low_bytes = np.frombuffer(encoded_indices.as_buffer(), np.uint8)
            last_index = 0
            for start in range(0, len(low_bytes), BLOCK_ROWS):
                deltas = np.diff(
                    low_bytes[start:][:BLOCK_ROWS], prepend=np.uint8(last_index % 256)
                )
                indices = last_index + deltas.cumsum(dtype=np.int64)
                local_block_ids = indices // indices_per_block
                last_index = int(indices[-1])
                yield local_block_ids * num_shards + shard_id.as_py(), indices - local_block_ids * indices_per_block

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, indices in _group_by_block(decode_indices(batches)):
            bootstrap_counts = (
                np.bincount(indices, minlength=indices_per_block)
                .astype(np.uint8)
                .reshape(-1, trees)
            )
            compressed = pa.compress(bootstrap_counts.T.tobytes(), "zstd", asbytes=True)
            yield _build_keyed_batch(block_id, compressed, "block", "draws")

    samples_df = draw_bootstrap_samples(
        train_df.sparkSession, num_shards, indices_per_shard, seed
    )
    return samples_df.mapInArrow(serialize_blocks, "block int, draws binary")


def build_training_blocks(
    train_df: DataFrame, thresholds: Sequence[np.ndarray], trees: int, seed: int
) -> DataFrame:
    """Encode ``train_df`` (feature columns, then the label) as blocks of ``cells`` and ``draws``."""
    num_shards = train_df.rdd.getNumPartitions()
    cells_df = _build_cell_blocks(train_df, thresholds, num_shards).repartitionById(
        num_shards, "block"
    )
    bootstrap_df = _build_bootstrap_blocks(
        train_df, trees, seed, num_shards
    ).repartitionById(num_shards, "block")
    return cells_df.join(bootstrap_df.hint("merge"), "block").select("cells", "draws")


def _compute_block_histogram(
    cells: np.ndarray, inputs: int, bootstrap_counts: np.ndarray, routes: Routes
) -> np.ndarray:
    """Sum one tree's bootstrap counts in one block by candidate feature, slot and cell."""
    sampled_rows = np.flatnonzero(bootstrap_counts[: len(cells) // inputs] > 0)
    slot_width = routes.targets.shape[1]
    row_offsets = sampled_rows * inputs
    weights = bootstrap_counts.take(sampled_rows).astype(float)
    node_ids = np.intp(0)

    def gather_cells(indices: np.ndarray, feature_lookup: np.ndarray) -> np.ndarray:
        return cells.take(
            row_offsets + feature_lookup.take(indices, mode="wrap"), mode="wrap"
        )

    for _ in range(routes.depth):
        node_ids = routes.targets.take(
            node_ids * slot_width + gather_cells(node_ids, routes.inputs), mode="wrap"
        )
    slots = routes.slots.take(node_ids, mode="wrap")
    histogram_size = routes.candidates.shape[1] * slot_width
    slot_offsets = slots * slot_width
    counts = [
        np.bincount(
            slot_offsets + gather_cells(slots, feature_lookup), weights, histogram_size
        )
        for feature_lookup in routes.candidates
    ]
    return np.array(counts, float)[:, :-slot_width]


def aggregate_label_counts(
    blocks_df: DataFrame, inputs: int, trees: int, routes: Mapping[int, Routes]
) -> dict[int, np.ndarray]:
    """Count each routed tree's samples by active node, candidate feature, bin and label in one pass.

    Aggregation runs on the executors, so the collected result's size is independent of row count.
    """
    broadcast_routes = blocks_df.sparkSession.sparkContext.broadcast(
        {t: tuple(r) for t, r in routes.items()}
    )

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for encoded_cells, compressed in zip(*batch.columns):
                cells = np.frombuffer(encoded_cells.as_buffer(), np.uint8)
                decompressed = pa.decompress(
                    compressed.as_buffer(), BLOCK_ROWS * trees, "zstd"
                )
                bootstrap_counts = np.frombuffer(decompressed, np.uint8).reshape(
                    trees, -1
                )
                for tree_id, route_fields in broadcast_routes.value.items():
                    counts = _compute_block_histogram(
                        cells, inputs, bootstrap_counts[tree_id], Routes(*route_fields)
                    )
                    totals[tree_id] = totals.get(tree_id, 0) + counts
        for tree_id, counts in totals.items():
            yield _build_keyed_batch(tree_id, counts.tobytes(), "tree", "counts")

    def merge_counts(partials):
        total = sum(np.frombuffer(counts.as_buffer()) for counts in partials["counts"])
        return pa.table({"tree": partials["tree"][:1], "counts": [total.tobytes()]})

    def deserialize_counts(counts: bytes, candidates: np.ndarray) -> np.ndarray:
        features_per_node, num_slots = candidates.shape
        return (
            np.frombuffer(counts)
            .reshape(features_per_node, num_slots - 1, -1, 2)
            .swapaxes(0, 1)
        )

    schema = "tree int, counts binary"
    totals = (
        blocks_df.mapInArrow(compute_partial_counts, schema)
        .groupBy("tree")
        .applyInArrow(merge_counts, schema)
        .collect()
    )
    broadcast_routes.destroy()
    return {
        tree_id: deserialize_counts(counts, routes[tree_id].candidates)
        for tree_id, counts in totals
    }


register_pickle_by_value(__name__)
