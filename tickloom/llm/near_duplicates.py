"""Near-duplicate detection with b-bit MinHash, a Hamming join and exact Jaccard verification."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    max_by,
    struct,
    to_json,
    when,
)

from tickloom.llm.batches import (
    count_per_row,
    derive_columns,
    document_id,
    lengths_to_offsets,
    row_indices,
    flag_run_starts,
    to_binary,
    to_ragged,
    sanitize_text,
)
from tickloom.llm.components import connected_components
from tickloom.llm.group_links import BLOCK_ROWS, find_spanning_edges
from tickloom.llm.hamming_join import MultiIndex, find_hamming_clusters
from tickloom.llm.joins import broadcast_if_small
from tickloom.llm.words import HASH_MULTIPLIER, hash_ngrams, hash_words
from tickloom.sources.scratch import materialize

# Small enough for the shingles of a slice to stay in the CPU cache across all permutations.
_SIGNATURE_SLICE_BYTES = 1 << 20
_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class NearDuplicateRule:
    """Documents match if their shingle sets have a Jaccard similarity of at least ``percent``.

    A signature has eight bits per permutation. With the default index, the probability that a pair
    falls outside the Hamming radius is 1 in 15,000 at exactly 85 percent similarity, and 1 in
    250 million at 90 percent. Lower thresholds need a larger radius.
    """

    shingle_words: int = 5
    percent: int = 85
    index: MultiIndex = MultiIndex()
    block_rows: int = BLOCK_ROWS
    seed: int = 0

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct 64-bit shingle hashes of each text as a ragged array."""
        words, offsets = hash_words(pc.ascii_lower(texts))
        lengths = np.diff(offsets)
        padding = np.where(lengths > 0, np.maximum(self.shingle_words - lengths, 0), 0)
        words = np.insert(words, np.repeat(offsets[1:], padding), 0)
        offsets = lengths_to_offsets(lengths + padding)
        shingles, starts = hash_ngrams(words, offsets, self.shingle_words)
        offsets = np.searchsorted(starts, offsets)
        for start, stop in pairwise(offsets.tolist()):
            shingles[start:stop].sort()
        is_first = flag_run_starts(shingles) | flag_run_starts(row_indices(offsets))
        return shingles[is_first], lengths_to_offsets(count_per_row(is_first, offsets))

    def sign(self, texts: pa.Array) -> tuple[np.ndarray, list[bytes], pa.Array]:
        """Return the size, 128-bit fingerprint and MinHash signature of each text's shingle set."""
        shingles, offsets = self.shingle_sets(texts)
        sizes = np.diff(offsets)
        n_permutations = self.index.symbols
        values = (shingles >> np.uint64(32)).astype(np.uint32)
        starts = offsets[:-1][sizes > 0]
        min_hashes = np.zeros((len(sizes), n_permutations), np.uint64)
        permuted = np.empty_like(values)
        for i in range(n_permutations):
            multiplier = np.uint32(
                xxhash.xxh32_intdigest(str(i).encode(), self.seed) | 1
            )
            np.multiply(values, multiplier, out=permuted)
            min_hashes[sizes > 0, i] = np.minimum.reduceat(permuted, starts)
        signatures = (
            ((min_hashes * HASH_MULTIPLIER) >> np.uint64(56)).astype(np.uint8).ravel()
        )
        fingerprints = [
            xxhash.xxh3_128_digest(part) for part in np.split(shingles, offsets[1:-1])
        ]
        return (
            sizes,
            fingerprints,
            to_binary(signatures, n_permutations * np.arange(len(offsets))),
        )

    def linked(self, left: Sequence[bytes], right: Sequence[bytes]) -> np.ndarray:
        """Return a boolean matrix marking the pairs of sets that meet the Jaccard threshold.

        Intersection sizes are computed by multiplying incidence matrices of the shared shingles.
        """
        sets = left if left is right else [*left, *right]
        sizes = np.array([len(shingles) // 8 for shingles in sets])
        shingles = np.frombuffer(b"".join(sets), np.uint64)
        order = np.argsort(shingles)
        is_first = flag_run_starts(shingles[order])
        is_shared = ~(is_first & np.append(is_first[1:], True))
        rows = row_indices(lengths_to_offsets(sizes))[order[is_shared]]
        columns = np.cumsum(is_first[is_shared]) - 1
        n_columns = int(is_first[is_shared].sum())
        step = max(1, _MATRIX_CELLS // len(sets))
        intersection = np.zeros((len(left), len(right)), np.int64)
        for first_column in range(0, n_columns, step):
            start, stop = np.searchsorted(columns, [first_column, first_column + step])
            incidence = np.zeros(
                (len(sets), min(step, n_columns - first_column)), np.float32
            )
            incidence[rows[start:stop], columns[start:stop] - first_column] = 1
            intersection += (
                incidence[: len(left)] @ incidence[-len(right) :].T
            ).astype(np.int64)
        union = sizes[: len(left), None] + sizes[None, -len(right) :] - intersection
        return 100 * intersection >= self.percent * union

    def loners(self, sets: DataFrame) -> DataFrame:
        """Return the sets with so many unique shingles that no two of them can match each other.

        This is typical of pages generated from one template. Matching sets share at least
        ``2 * percent / (100 + percent)`` of their mean size, so one of the two must share at least
        that fraction of its shingles with its group.
        """

        def unpack_shingles(items: pa.Array) -> tuple[np.ndarray, pa.Array]:
            shingles, offsets = to_ragged(items, np.int64)
            return np.diff(offsets), pa.ListArray.from_arrays(
                offsets.astype(np.int32), shingles
            )

        unpacked = derive_columns(
            sets, "item", unpack_shingles, "size long, shingles array<long>"
        )
        exploded = unpacked.select(
            "group", "id", "size", explode("shingles").alias("shingle")
        )
        frequencies = exploded.groupBy("group", "shingle").agg(
            count("*").alias("holders"),
            F.min("id").alias("id"),
            F.min("size").alias("size"),
        )
        unique_counts = (
            frequencies.where(col("holders") == 1)
            .groupBy("group", "id", "size")
            .count()
        )
        n_shared = col("size") - col("count")
        has_low_overlap = (100 + self.percent) * n_shared < 2 * self.percent * col(
            "size"
        )
        return unique_counts.where(has_low_overlap).select("group", "id")


# Covers Hamming distances up to 43 of 132 symbols; misses 1 in 5,000 pairs at exactly 80 percent.
JACCARD_80_RULE = NearDuplicateRule(percent=80, index=MultiIndex(chunks=22, width=6))


def _deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep the row whose text sorts last for each id. Only rows with duplicate ids are shuffled."""
    counts = docs.where(col("doc_id").isNotNull()).groupBy("doc_id").count()
    duplicate_ids = materialize(
        counts.where(col("count") > 1).select("doc_id"), "repeated-ids"
    )
    if duplicate_ids.isEmpty():
        return docs
    duplicate_ids = broadcast_if_small(duplicate_ids)
    rows = docs.select("doc_id", sanitize_text(), struct("*").alias("row"))
    max_row = max_by("row", struct("text", to_json("row"))).alias("row")
    deduplicated = (
        rows.join(duplicate_ids, "doc_id", "left_semi").groupBy("doc_id").agg(max_row)
    )
    return (
        rows.join(duplicate_ids, "doc_id", "left_anti")
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )


def _verify_clusters(
    texts: DataFrame, clusters: DataFrame, rule: NearDuplicateRule
) -> DataFrame:
    """Split candidate clusters into connected components using exact Jaccard similarity."""
    members = clusters.union(clusters.select("root", "root").distinct()).toDF(
        "doc_id", "group"
    )
    members = texts.join(
        broadcast_if_small(materialize(members, "candidates")), "doc_id"
    )
    sets = derive_columns(
        members.withColumnRenamed("doc_id", "id"),
        "text",
        lambda batch: [to_binary(*rule.shingle_sets(batch))],
        "item binary",
    )
    return connected_components(
        find_spanning_edges(sets, rule.linked, rule.block_rows, rule.loners)
    )


def _compute_components(docs: DataFrame, rule: NearDuplicateRule) -> DataFrame:
    texts = docs.select(document_id(), sanitize_text())
    schema = "n_shingles long, fingerprint binary, signature binary"
    signatures = materialize(
        derive_columns(texts, "text", rule.sign, schema, _SIGNATURE_SLICE_BYTES),
        "signed",
    )
    is_matchable = col("doc_id").isNotNull() & (col("n_shingles") > 0)

    # Documents with identical shingle sets always match, so keep one representative per set.
    by_fingerprint = signatures.where(is_matchable).groupBy("fingerprint", "signature")
    distinct_sets = by_fingerprint.agg(
        F.min("doc_id").alias("id"), count("*").alias("copies")
    )
    distinct_sets = materialize(distinct_sets, "distinct-sets")
    clusters = find_hamming_clusters(
        distinct_sets.select("id", "signature"), rule.index, rule.block_rows
    )
    roots = broadcast_if_small(_verify_clusters(texts, clusters, rule))

    duplicate_sets = broadcast_if_small(
        distinct_sets.where(col("copies") > 1).select("fingerprint", "id")
    )
    component = when(col("doc_id").isNotNull(), coalesce("root", "id"))
    return (
        signatures.join(duplicate_sets, "fingerprint", "left")
        .withColumn("id", coalesce("id", "doc_id"))
        .join(roots, "id", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))
    )


def find_duplicate_components(
    docs: DataFrame, rule: NearDuplicateRule = NearDuplicateRule()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every document.

    ``component_id`` is the smallest id in the connected component, and that document is kept. ASCII
    letters are lowercased, and texts are never truncated. A text shorter than the shingle size
    yields one shingle. A text that is null or has no words yields none, matches nothing and is
    kept. Rows are deduplicated by ``doc_id``, using the text that sorts last. A row with a null
    ``doc_id`` is never matched: it is kept with a null component. Extra columns are ignored,
    regardless of name. Empty input produces an empty result.
    """
    return _compute_components(_deduplicate_by_id(docs.select("doc_id", "text")), rule)


def drop_near_duplicates(
    docs: DataFrame, rule: NearDuplicateRule = NearDuplicateRule()
) -> DataFrame:
    """Return the documents that ``find_duplicate_components`` keeps, preserving all columns."""
    docs = _deduplicate_by_id(docs)
    duplicates = materialize(
        _compute_components(docs, rule).where(~col("kept")).select("doc_id"), "copies"
    )
    rows = docs.select("doc_id", struct("*").alias("row"))
    return rows.join(broadcast_if_small(duplicates), "doc_id", "left_anti").select(
        "row.*"
    )
