"""Find edges between similar members of groups of any size, without materializing all pairs."""

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    concat,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tickloom.llm.batches import map_rows
from tickloom.llm.components import EDGE_SCHEMA, UnionFind
from tickloom.llm.joins import broadcast_if_small
from tickloom.sources.scratch import materialize

# Returns the boolean pairwise similarity matrix for two lists of items.
SimilarityFn = Callable[[Sequence[bytes], Sequence[bytes]], np.ndarray]

# Returns the ``group`` and ``id`` of a subset of members, no two of which are similar in a group.
IsolatedMemberFinder = Callable[[DataFrame], DataFrame]

BLOCK_ROWS = 512
_BLOCK_BYTES = 8 << 20
_MAX_HUBS = 64
_TILE_KEYS = ("group", "low", "high")

# Up to this many blocks, pairwise comparison is cheaper than searching for isolated members.
_BLOCK_COUNT_THRESHOLD = 4


def _choose_hubs(samples: DataFrame, similarity_fn: SimilarityFn) -> DataFrame:
    """Select the highest-degree members of the largest component in each group's sample."""

    def select_hubs(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, group_rows in groupby(rows, lambda row: row[0]):
            sample = list(group_rows)
            items = [row[-1] for row in sample]
            labels = np.arange(len(sample))
            union_find = UnionFind()
            adjacency = similarity_fn(items, items)
            union_find.add(*np.nonzero(adjacency))
            labels.put(*union_find.drain())
            largest_component = np.flatnonzero(labels == np.bincount(labels).argmax())
            ranking = np.argsort(
                -adjacency[largest_component].sum(axis=1), kind="stable"
            )
            yield from (sample[idx] for idx in largest_component[ranking[:_MAX_HUBS]])

    ordered = samples.repartition("group", "block").sortWithinPartitions("group", "id")
    schema = "group long, blocks long, id long, item binary"
    return map_rows(
        ordered.select("group", "blocks", "id", "item"), select_hubs, schema, _MAX_HUBS
    )


def _find_cores(
    members: DataFrame, large_groups: DataFrame, similarity_fn: SimilarityFn
) -> DataFrame:
    """Return members of large groups, with ``core`` set to the lowest hub ID if a hub matches."""
    bucketed = members.join(large_groups, "group").withColumn(
        "block", pmod(F.hash("id"), "blocks")
    )
    hubs = materialize(
        _choose_hubs(bucketed.where(col("block") == 0), similarity_fn), "hubs"
    )
    all_blocks = explode(sequence(lit(0), col("blocks") - 1))
    replicated_hubs = hubs.repartition(_MAX_HUBS, "id").withColumn("block", all_blocks)
    replicated_hubs = replicated_hubs.withColumn("is_hub", lit(True))

    def compare_to_hubs(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (group, _), block in groupby(rows, lambda row: row[:2]):
            member_items, hub_items = {}, {}
            for *_, member_id, item, is_hub in block:
                (hub_items if is_hub else member_items)[member_id] = item
            core_mask = [False] * len(member_items)
            if member_items and hub_items:
                core_mask = similarity_fn(
                    list(member_items.values()), list(hub_items.values())
                ).any(axis=1)
            core_id = min(hub_items, default=None)
            for (member_id, item), in_core in zip(member_items.items(), core_mask):
                yield group, member_id, item, core_id if in_core else None

    blocks = bucketed.unionByName(replicated_hubs, allowMissingColumns=True)
    blocks = blocks.select("group", "block", "id", "item", "is_hub").repartition(
        "group", "block"
    )
    schema = "group long, id long, item binary, core long"
    labelled = map_rows(
        blocks.sortWithinPartitions("group", "block"),
        compare_to_hubs,
        schema,
        _MAX_HUBS,
    )
    return materialize(labelled, "crowded-groups")


def _flag_isolated_members(
    labelled: DataFrame, weight: Column, find_isolated: IsolatedMemberFinder | None
) -> DataFrame:
    """Flag isolated members as ``is_loner``, checking only groups with many non-core members."""
    if find_isolated:
        non_core = labelled.where(isnull("core")).drop("core")
        sizes = non_core.groupBy("group").agg(F.sum(weight).alias("blocks"))
        large_groups = materialize(
            sizes.where(col("blocks") > _BLOCK_COUNT_THRESHOLD), "loose-groups"
        )
        if not large_groups.isEmpty():
            isolated = find_isolated(
                non_core.join(broadcast_if_small(large_groups), "group", "left_semi")
            )
            flagged = materialize(isolated.withColumn("is_loner", lit(True)), "loners")
            joined = labelled.join(broadcast_if_small(flagged), ["group", "id"], "left")
            return joined.fillna({"is_loner": False})
    return labelled.withColumn("is_loner", lit(False))


def _tile_large_groups(labelled: DataFrame, weight: Column) -> DataFrame:
    """Hash members into blocks and replicate each block to every tile (block pair) it needs."""

    def block_range(start: Column, count: Column) -> Column:
        return when(count > 0, sequence(start, start + count - 1)).otherwise(array())

    in_core = isnotnull("core")
    is_isolated = col("is_loner")
    id_hash = xxhash64("id")
    categories = {
        "outer": ~in_core & ~is_isolated,
        "lone": is_isolated,
        "inner": in_core,
    }
    sizes = {
        name: F.sum(when(cond, weight).otherwise(0))
        for name, cond in categories.items()
    }
    block_counts = labelled.groupBy("group").agg(
        *(ceil(sizes[name]).alias(name) for name in categories)
    )
    n_outer, n_isolated, n_core = map(col, categories)
    block_counts = materialize(
        block_counts.where((n_outer > 0) | (n_isolated * n_core > 0)), "group-blocks"
    )
    block = (
        when(in_core, n_outer + n_isolated + pmod(id_hash, n_core))
        .when(is_isolated, n_outer + pmod(id_hash, n_isolated))
        .otherwise(pmod(id_hash, n_outer))
    )
    partners = concat(
        block_range(lit(0), n_outer),
        block_range(n_outer, when(~is_isolated, n_isolated)),
        block_range(n_outer + n_isolated, when(~in_core, n_core)),
    )
    low = least("block", "partner")
    high = greatest("block", "partner")
    return (
        labelled.join(broadcast_if_small(block_counts), "group")
        .select(
            "group",
            "id",
            "item",
            block.alias("block"),
            explode(partners).alias("partner"),
        )
        .select("group", low.alias("low"), high.alias("high"), "block", "id", "item")
    )


def _find_tile_edges(tiles: DataFrame, similarity_fn: SimilarityFn) -> DataFrame:
    def find_edges(rows: Iterator[tuple]) -> Iterator[tuple]:
        union_find = UnionFind()
        for (_, low, high), tile in groupby(rows, lambda row: row[:3]):
            ids = {low: [], high: []}
            items = {low: [], high: []}
            for *_, block, member_id, item in tile:
                ids[block].append(member_id)
                items[block].append(item)
            if ids[low] and ids[high]:
                left, right = np.nonzero(similarity_fn(items[low], items[high]))
                union_find.add(np.array(ids[low])[left], np.array(ids[high])[right])
            if union_find.is_full():
                yield from zip(*union_find.drain())
        yield from zip(*union_find.drain())

    return map_rows(
        tiles.repartition(*_TILE_KEYS).sortWithinPartitions(*_TILE_KEYS),
        find_edges,
        EDGE_SCHEMA,
    )


def find_spanning_edges(
    members: DataFrame,
    similarity_fn: SimilarityFn,
    block_rows: int = BLOCK_ROWS,
    find_isolated: IsolatedMemberFinder | None = None,
) -> DataFrame:
    """Return edges with the same connected components as all similar pairs within each group.

    ``members`` has a ``group``, an ``id`` and a binary ``item``. A group that fits in one block is
    compared directly. In a larger group, one block is used as a sample to select connected hubs.
    Members similar to any hub form a core, which is already connected and needs no internal
    comparisons. The rest are compared with each other and with the core block by block, across many
    tasks, skipping pairs of isolated members. A large group of near-duplicates or isolated members
    therefore takes linear time, and no pair that affects connectivity is missed.
    """
    members = materialize(members.select("group", "id", "item"), "group-members")
    byte_fraction = least(octet_length("item") / _BLOCK_BYTES, lit(0.5))
    weight = greatest(lit(1 / block_rows), byte_fraction)
    sizes = members.groupBy("group").agg(ceil(F.sum(weight)).alias("blocks"))
    large_groups = materialize(sizes.where(col("blocks") > 1), "group-sizes")
    first_block = [lit(0).cast("long").alias(name) for name in ("low", "high", "block")]
    tiles = members.select("group", *first_block, "id", "item")
    if large_groups.isEmpty():
        return _find_tile_edges(tiles, similarity_fn)
    large_groups = broadcast_if_small(large_groups)
    labelled = _find_cores(members, large_groups, similarity_fn)
    large_group_tiles = _tile_large_groups(
        _flag_isolated_members(labelled, weight, find_isolated), weight
    )
    tiles = tiles.join(large_groups, "group", "left_anti").unionByName(
        large_group_tiles
    )
    return _find_tile_edges(tiles, similarity_fn).union(
        labelled.select("id", "core").dropna()
    )
