"""Score documents with Stupid Backoff (Brants et al., 2007) using corpus-wide n-gram counts.

A word's score is the relative frequency of the longest known n-gram ending in it, multiplied by a
penalty for each context word dropped. Counts are leave-one-out: a document's own n-grams are
subtracted, since otherwise every document would score as fluent by matching itself.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    octet_length,
    pmod,
    try_divide,
    xxhash64,
)

from tickloom.llm.batches import (
    derive_columns,
    document_id,
    row_indices,
    positions_in_row,
    flag_run_starts,
    sanitize_text,
)
from tickloom.llm.ngram_counts import (
    EMPTY_NGRAM,
    NGRAM_SCHEMA,
    Layout,
    counts_in_key_order,
    join_counts,
)
from tickloom.llm.words import hash_ngrams, hash_words

_SCORE_SCHEMA = (
    "doc_id long, n_words long, log10_score double, n_backoffs long, n_unknown long"
)

# Per-document overhead in a block, excluding the text.
_ROW_BYTES = 64


@dataclass(frozen=True)
class BackoffModel:
    """Configuration for a backoff model over n-grams of up to ``order`` words.

    N-grams that occur fewer than ``min_count`` times are treated as unknown. A ``min_count`` of 2
    is lossless for documents included in the counts. ``block_bytes`` is the amount of text
    processed at a time; neither it nor ``fan_out_bits`` affects the scores.
    """

    order: int = 3
    penalty: float = 0.4
    min_count: int = 2
    block_bytes: int = 8 << 20
    fan_out_bits: int = 10

    def __post_init__(self):
        if self.order < 1 or self.min_count < 1 or not 0 < self.penalty <= 1:
            raise ValueError(
                "order and min_count must be positive, and penalty at most 1"
            )


class _NgramBlock:
    """The documents of one block, exploded into n-grams."""

    def __init__(self, rows: pa.Table, model: BackoffModel, layout: Layout):
        decompress = zstandard.ZstdDecompressor().decompress
        texts = pa.array(map(decompress, rows["packed"].to_pylist()), pa.binary()).view(
            pa.string()
        )
        self._words, self._offsets = hash_words(pc.ascii_lower(texts))
        self._owners = row_indices(self._offsets)
        self._doc_ids = rows["doc_id"]
        self._counted = rows["counted"].to_numpy()
        self._model, self._layout = model, layout

    def _grams(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the key and last-word position of each n-gram of the given order."""
        hashes, starts = hash_ngrams(self._words, self._offsets, order)
        return self._layout.keys(hashes), starts + (order - 1)

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct n-gram keys and their counts in the counted documents."""
        all_keys = [EMPTY_NGRAM]
        uncounted_keys = [EMPTY_NGRAM]
        for keys, ends in map(self._grams, range(1, self._model.order + 1)):
            all_keys.append(keys)
            uncounted_keys.append(keys[~self._counted[self._owners[ends]]])
        keys = np.concatenate(all_keys)
        keys.sort()
        starts = np.flatnonzero(flag_run_starts(keys))
        keys, counts = keys[starts], np.diff(starts, append=len(keys))
        np.subtract.at(
            counts, np.searchsorted(keys, np.sort(np.concatenate(uncounted_keys))), 1
        )
        counts[0] += np.diff(self._offsets)[self._counted].sum()
        return keys, counts

    def _elsewhere(
        self, order: int, distinct_keys: np.ndarray, corpus_counts: np.ndarray
    ) -> np.ndarray:
        """For each word, count the occurrences in other documents of the n-gram ending in it."""
        keys, ends = self._grams(order)
        key_order = np.argsort(keys)
        packed = np.sort(
            np.searchsorted(distinct_keys, keys[key_order]) << 32 | ends[key_order]
        )
        key_indices = packed >> 32
        ends = packed & 0xFFFFFFFF
        doc_indices = self._owners[ends]
        in_doc_counts = np.diff(
            np.flatnonzero(flag_run_starts(key_indices) | flag_run_starts(doc_indices)),
            append=len(doc_indices),
        )
        counts = np.zeros(len(self._words), np.int64)
        counts[ends] = (
            corpus_counts[key_indices]
            - np.repeat(in_doc_counts, in_doc_counts) * self._counted[doc_indices]
        )
        return counts

    def scores(self, corpus_counts: np.ndarray) -> pa.Table:
        """Sum word scores per document, given the corpus counts for the keys from ``distinct``."""
        distinct_keys = self.distinct()[0]
        n_words = np.diff(self._offsets)
        context_counts = (corpus_counts[0] - n_words * self._counted)[self._owners]
        frequencies = 1 / (context_counts + 1)
        matched_order = np.zeros(len(context_counts), np.int8)
        for order in range(1, self._model.order + 1):
            counts = self._elsewhere(order, distinct_keys, corpus_counts)
            is_known = (counts > 0) & (context_counts > 0)
            np.divide(counts, context_counts, out=frequencies, where=is_known)
            matched_order[is_known] = order
            context_counts = np.roll(counts, 1)
        backoffs = (
            np.minimum(positions_in_row(self._offsets) + 1, self._model.order)
            - matched_order
        )
        scores = np.log10(frequencies) + backoffs * np.log10(self._model.penalty)

        def sum_per_document(values: np.ndarray, dtype: type) -> np.ndarray:
            return np.bincount(self._owners, values, len(n_words)).astype(dtype)

        return pa.table(
            {
                "doc_id": self._doc_ids,
                "n_words": n_words,
                "log10_score": sum_per_document(scores, np.float64),
                "n_backoffs": sum_per_document(backoffs, np.int64),
                "n_unknown": sum_per_document(matched_order == 0, np.int64),
            }
        )


def _compress(texts: pa.Array) -> list[list[bytes]]:
    compress = zstandard.ZstdCompressor(level=1).compress
    return [list(map(compress, texts.cast(pa.binary()).to_pylist()))]


def score_documents(
    docs: DataFrame,
    model: BackoffModel = BackoffModel(),
    count_filter: Column | None = None,
) -> DataFrame:
    """Return each row's word, backoff and unknown-word counts, ``log10_score`` and perplexity.

    N-gram counts come from all documents, or only those matching ``count_filter``, such as a
    trusted source. ASCII letters are lowercased and n-grams never cross document boundaries. The
    first words of a document use the available context without penalty. An unknown word backs off
    one more step, to a frequency of ``1 / (counted words + 1)``.

    Texts are never truncated. A null or empty text scores 0 and has a null perplexity. Each row is
    a separate document, even with a duplicate or null ``doc_id``, so duplicates raise each other's
    scores. Extra columns are ignored regardless of name. Empty input yields an empty result.
    """
    is_counted = (
        lit(True) if count_filter is None else coalesce(count_filter, lit(False))
    )
    texts = docs.select(document_id(), is_counted.alias("counted"), sanitize_text())
    total_bytes = texts.agg(F.sum(octet_length("text") + _ROW_BYTES)).first()[0] or 0
    n_blocks = max(
        docs.sparkSession.sparkContext.defaultParallelism,
        total_bytes // model.block_bytes + 1,
    )
    layout = Layout((n_blocks - 1).bit_length(), model.fan_out_bits)

    def count_ngrams(key: tuple, rows: pa.Table) -> pa.Table:
        return layout.cut(
            key[0].as_py(),
            *_NgramBlock(rows, model, layout).distinct(),
            layout.levels[0]
        )

    def score_block(rows: pa.Table, corpus_counts: pa.Table) -> pa.Table:
        return _NgramBlock(rows, model, layout).scores(
            counts_in_key_order(corpus_counts)
        )

    # Counting and scoring reuse one shuffle, and a retried task rebuilds the same blocks.
    texts = texts.withColumn("block", pmod(xxhash64("doc_id", "text"), lit(n_blocks)))
    blocks = (
        derive_columns(texts, "text", _compress, "packed binary")
        .repartition("block")
        .groupBy("block")
    )
    counts_df = join_counts(
        blocks.applyInArrow(count_ngrams, NGRAM_SCHEMA), layout, model.min_count
    )
    scores_df = blocks.cogroup(counts_df.groupBy("sender")).applyInArrow(
        score_block, _SCORE_SCHEMA
    )
    return scores_df.withColumn(
        "perplexity", F.pow(10.0, -try_divide("log10_score", "n_words"))
    )
