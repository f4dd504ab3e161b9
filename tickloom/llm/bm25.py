"""A BM25 inverted index that uses block-max WAND to find every entry scoring above a threshold.

Blocks are fixed ranges of entries. No entry reaches the threshold on its common terms alone, so
candidate blocks come only from the short posting lists of rare terms (Turtle and Flood, 1995).
A block is skipped if its upper bound is below the threshold; otherwise WAND traverses it from pivot
to pivot (Ding and Suel, 2011). Search is vectorized over thousands of queries, one per matrix row.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from tickloom.llm.batches import lengths_to_offsets, row_indices, flag_run_starts

_BLOCK_ENTRIES = 8
_POSTINGS_PER_BATCH = 1 << 16
_TRAVERSALS_PER_BATCH = 4096

# An entry's common terms are its most frequent ones whose weights sum to this fraction of the
# threshold. It trades rare posting list length against wasted block visits; results are unaffected.
_COMMON_SHARE = 0.6

# Upper bounds are rounded up to multiples of 1 / _BOUND_SCALE, so sums are exact and conservative.
_BOUND_BITS = 15
_BOUND_SCALE = 1 << (_BOUND_BITS - 1)


def _upper_bounds(weights: np.ndarray) -> np.ndarray:
    return (np.minimum(weights, 1) * _BOUND_SCALE).astype(np.int32) + 1


class Bm25Index:
    """BM25 index over arrays of term IDs. Scores are normalized by each entry's self-score."""

    def __init__(
        self,
        entries: Sequence[np.ndarray],
        n_terms: int,
        threshold: float,
        k1: float = 1.2,
        b: float = 0.75,
    ):
        self.n_terms, self._threshold = n_terms, threshold
        self._stride = (len(entries) // _BLOCK_ENTRIES + 1) * _BLOCK_ENTRIES
        lengths = np.array([len(entry) for entry in entries], np.int64)
        occurrences = np.concatenate([lengths[:0], *entries]) * self._stride
        postings, counts = np.unique(
            occurrences + row_indices(lengths_to_offsets(lengths)), return_counts=True
        )
        terms, entry_ids = np.divmod(postings, self._stride)
        doc_freq = np.bincount(terms)[terms]
        idf = np.log1p((len(entries) - doc_freq + 0.5) / (doc_freq + 0.5))
        relative_length = lengths[entry_ids] * len(entries) / max(1, lengths.sum())
        weights = (
            idf * counts * (k1 + 1) / (counts + k1 * (1 - b + b * relative_length))
        )
        weights /= np.bincount(entry_ids, weights)[entry_ids]

        # All posting lists share one sorted array of term * stride + entry, ending in a sentinel.
        self._postings = np.append(postings, (n_terms + 1) * self._stride)
        self._weights = np.append(weights, 0)
        is_block_start = flag_run_starts(postings // _BLOCK_ENTRIES)
        maxima = np.maximum.reduceat(
            _upper_bounds(weights), np.flatnonzero(is_block_start)
        )
        self._block_maxima = np.pad(maxima[np.cumsum(is_block_start) - 1], (0, 1))
        self._rare, self._rare_offsets = self._rare_lists(
            terms, entry_ids, weights, doc_freq
        )

    def _rare_lists(
        self,
        terms: np.ndarray,
        entry_ids: np.ndarray,
        weights: np.ndarray,
        doc_freq: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Build a ragged array that lists, for each term, the entries in which it is a rare term.

        The low bits store the term's weight as a fraction of the score needed beyond common terms.
        """
        common_first = np.lexsort((-doc_freq, entry_ids))
        cum_weights = np.cumsum(weights[common_first])
        is_start = flag_run_starts(entry_ids[common_first])
        cum_weights -= (cum_weights - weights[common_first])[is_start][
            np.cumsum(is_start) - 1
        ]
        is_rare = np.empty(len(terms), bool)
        is_rare[common_first] = cum_weights > _COMMON_SHARE * self._threshold
        score_gap = (
            self._threshold - np.bincount(entry_ids, weights * ~is_rare)[entry_ids]
        )
        packed = entry_ids << _BOUND_BITS | _upper_bounds(weights / score_gap)
        return packed[is_rare], lengths_to_offsets(
            np.bincount(terms[is_rare], minlength=self.n_terms + 1)
        )

    def _visits(self, queries: np.ndarray) -> Iterator[np.ndarray]:
        """Yield batches of candidate blocks, as query * stride + the block's first entry."""
        lengths = np.diff(self._rare_offsets)[queries]
        totals = lengths.sum(axis=1)
        pending = np.zeros(0, np.int64)
        split_points = (
            np.flatnonzero(np.diff(np.cumsum(totals) // _POSTINGS_PER_BATCH)) + 1
        )
        for query_ids in np.split(np.arange(len(queries)), split_points):
            sizes = lengths[query_ids].ravel()
            shifts = (
                self._rare_offsets[queries[query_ids].ravel()]
                - lengths_to_offsets(sizes)[:-1]
            )
            postings = self._rare[np.repeat(shifts, sizes) + np.arange(sizes.sum())]
            postings += np.repeat(
                query_ids * self._stride << _BOUND_BITS, totals[query_ids]
            )
            postings.sort()
            starts = np.flatnonzero(flag_run_starts(postings >> _BOUND_BITS))
            is_candidate = (
                np.add.reduceat(postings & (2 * _BOUND_SCALE - 1), starts)
                >= _BOUND_SCALE
            )
            blocks = (
                (postings[starts[is_candidate]] >> _BOUND_BITS)
                // _BLOCK_ENTRIES
                * _BLOCK_ENTRIES
            )
            pending = np.append(pending, blocks[flag_run_starts(blocks)])
            *full_batches, pending = np.split(
                pending,
                range(_TRAVERSALS_PER_BATCH, len(pending), _TRAVERSALS_PER_BATCH),
            )
            yield from full_batches
        yield pending

    def _walk(
        self, terms: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Run WAND for each row of ``terms`` over the block whose first entry is in ``starts``."""
        traversal_ids = np.arange(len(terms))
        bases = terms * self._stride
        stops = starts + _BLOCK_ENTRIES
        cursors = np.searchsorted(self._postings, bases + starts[:, None])
        bounds = self._block_maxima[cursors] * (
            self._postings[cursors] - bases < stops[:, None]
        )
        scaled_threshold = self._threshold * _BOUND_SCALE
        active = bounds.sum(axis=1) >= scaled_threshold
        while active.any():
            traversal_ids = traversal_ids[active]
            bases = bases[active]
            stops = stops[active]
            cursors, bounds = cursors[active], bounds[active]
            entry_ids = self._postings[cursors] - bases
            order = np.argsort(entry_ids, axis=1)
            meets_threshold = (
                np.take_along_axis(bounds, order, 1).cumsum(axis=1) >= scaled_threshold
            )
            rows = np.arange(len(traversal_ids))
            pivots = entry_ids[rows, order[rows, meets_threshold.argmax(axis=1)]]
            active = pivots < stops
            aligned = entry_ids.min(axis=1) == pivots
            scored = np.flatnonzero(active & aligned)
            on_pivot = entry_ids[scored] == pivots[scored, None]
            scores = (self._weights[cursors[scored]] * on_pivot).sum(axis=1)
            hits = scores >= self._threshold
            yield traversal_ids[scored[hits]], pivots[scored[hits]], scores[hits]
            targets = (pivots + aligned)[:, None]
            to_advance = (entry_ids < targets) & active[:, None]
            cursors[to_advance] = np.searchsorted(
                self._postings, (bases + targets)[to_advance]
            )

    def search(self, queries: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """Yield every (query, entry, score) that reaches the threshold, which must be positive.

        Each row of ``queries`` contains distinct term IDs, padded with ``n_terms``.
        """
        for candidates in self._visits(queries):
            query_ids, block_starts = np.divmod(candidates, self._stride)
            for traversal_ids, entry_ids, scores in self._walk(
                queries[query_ids], block_starts
            ):
                yield from zip(
                    query_ids[traversal_ids].tolist(),
                    entry_ids.tolist(),
                    scores.tolist(),
                )
