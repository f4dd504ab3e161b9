"""Count the hashed n-grams of a corpus and join the counts back to their occurrences.

Documents are processed in blocks. A block's distinct n-grams are sorted by hash and partitioned
into hash buckets. Each partition is one row, with compressed columns of keys and counts. This takes
a quarter of the space of one row per n-gram, and a frequent n-gram appears at most once per block.

This is only efficient with many keys per row, so a block has at most ``2 ** fan_out_bits``
partitions. Larger corpora use intermediate aggregation groups (relays), which merge the rows of
that many senders and repartition them into finer buckets. One level handles about 8 GB of text, two
8 TB and three 8 PB; each group is about the size of a block.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import shiftright

from tickloom.llm.batches import pack, flag_run_starts, unpack

NGRAM_SCHEMA = "sender long, bucket long, keys binary, counts binary"
_LOOKUP_RESULT_SCHEMA = "sender long, bucket long, counts binary"

# The key of the zero-length n-gram. It occurs once per word, so its count is the corpus size.
EMPTY_NGRAM = np.zeros(1, np.uint64)

# With about four million keys per bucket, this gives a hash collision for one n-gram in 60 million.
_BITS_WITHIN_BUCKET = 48


@dataclass(frozen=True)
class Layout:
    """Partitioning of the count table: ``2 ** bucket_bits`` buckets and at most as many blocks."""

    bucket_bits: int
    fan_out_bits: int = 10

    @property
    def key_bits(self) -> int:
        return min(64, self.bucket_bits + _BITS_WITHIN_BUCKET)

    @property
    def levels(self) -> list[int]:
        """The number of leading key bits that determine the bucket at each level."""
        return [
            *range(self.fan_out_bits, self.bucket_bits, self.fan_out_bits),
            self.bucket_bits,
        ]

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        return hashes >> np.uint64(64 - self.key_bits)

    def cut(
        self, sender: int, keys: np.ndarray, counts: np.ndarray, prefix_bits: int
    ) -> pa.Table:
        """Partition sorted distinct keys into ``NGRAM_SCHEMA`` rows by their leading bits."""
        buckets = (keys >> np.uint64(self.key_bits - prefix_bits)).astype(np.int64)
        starts = np.flatnonzero(flag_run_starts(buckets))
        slices = [slice(start, stop) for start, stop in pairwise([*starts, len(keys)])]
        packed_deltas = [
            pack(np.diff(keys[part], prepend=np.uint64(0))) for part in slices
        ]
        return pa.table(
            {
                "sender": np.full(len(slices), sender),
                "bucket": buckets[starts],
                "keys": pa.array(packed_deltas, pa.binary()),
                "counts": pa.array(
                    [_pack_counts(counts[part]) for part in slices], pa.binary()
                ),
            }
        )


def _pack_counts(counts: np.ndarray) -> bytes:
    downcast = counts.astype(np.min_scalar_type(counts.max(initial=0)))
    return bytes([downcast.itemsize]) + pack(downcast)


def _unpack_counts(rows: pa.Table) -> np.ndarray:
    arrays = [
        unpack(packed[1:], f"u{packed[0]}") for packed in rows["counts"].to_pylist()
    ]
    return np.concatenate([np.zeros(0, np.uint64), *arrays]).view(np.int64)


def _unpack_keys(rows: pa.Table) -> Iterator[np.ndarray]:
    return (np.cumsum(unpack(packed, np.uint64)) for packed in rows["keys"].to_pylist())


def _merge_counts(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys in ``rows`` and the total count for each."""
    keys = np.concatenate([np.zeros(0, np.uint64), *_unpack_keys(rows)])
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(flag_run_starts(keys))
    return keys[starts], np.add.reduceat(_unpack_counts(rows)[order], starts)


def _lookup_counts(
    requests: pa.Table, keys: np.ndarray, counts: np.ndarray
) -> pa.Table:
    """Left-join each request row's keys to their counts, in order, using 0 for missing keys."""
    keys = np.append(keys, np.uint64(0))
    counts = np.append(counts, 0)
    results = []
    for lookup_keys in _unpack_keys(requests):
        indices = np.searchsorted(keys[:-1], lookup_keys)
        results.append(_pack_counts(counts[indices] * (keys[indices] == lookup_keys)))
    senders = requests.select(["sender", "bucket"])
    return senders.append_column("counts", pa.array(results, pa.binary()))


def counts_in_key_order(results: pa.Table) -> np.ndarray:
    """Unpack one sender's lookup results into counts aligned with its sorted distinct keys."""
    return _unpack_counts(results.sort_by("bucket"))


def build_count_table(ngrams: DataFrame, layout: Layout, min_count: int) -> DataFrame:
    """Aggregate counts into one row per bucket, dropping n-grams below ``min_count``."""

    def aggregate_bucket(rows: pa.Table) -> pa.Table:
        keys, counts = _merge_counts(rows)
        keep_mask = (counts >= min_count) | (keys == EMPTY_NGRAM)
        return layout.cut(0, keys[keep_mask], counts[keep_mask], layout.bucket_bits)

    return ngrams.groupBy("bucket").applyInArrow(aggregate_bucket, NGRAM_SCHEMA)


def join_counts(
    ngrams: DataFrame, layout: Layout, min_count: int, level: int = 0
) -> DataFrame:
    """Look up the corpus-wide counts for the keys in each ``NGRAM_SCHEMA`` row."""
    if level == len(layout.levels) - 1:
        # Repartition once so that the aggregation and the join reuse the same shuffle.
        ngrams = ngrams.repartition("bucket")
        count_table = build_count_table(ngrams, layout, min_count)
        joined = ngrams.groupBy("bucket").cogroup(count_table.groupBy("bucket"))
        return joined.applyInArrow(
            lambda requests, totals: _lookup_counts(requests, *_merge_counts(totals)),
            _LOOKUP_RESULT_SCHEMA,
        )

    bits, next_bits = layout.levels[level : level + 2]
    ngrams = ngrams.withColumn("relay", shiftright("sender", next_bits - bits))
    relays = ngrams.repartition("relay", "bucket").groupBy("relay", "bucket")

    def merge_requests(key: tuple, rows: pa.Table) -> pa.Table:
        return layout.cut(key[0].as_py(), *_merge_counts(rows), next_bits)

    def resolve_requests(requests: pa.Table, results: pa.Table) -> pa.Table:
        return _lookup_counts(
            requests, _merge_counts(requests)[0], counts_in_key_order(results)
        )

    results = join_counts(
        relays.applyInArrow(merge_requests, NGRAM_SCHEMA), layout, min_count, level + 1
    )
    results = results.withColumn("coarser", shiftright("bucket", next_bits - bits))
    cogrouped = relays.cogroup(results.groupBy("sender", "coarser"))
    return cogrouped.applyInArrow(resolve_requests, _LOOKUP_RESULT_SCHEMA)
