"""Canonical length-limited Huffman codes over token ids."""

from functools import cached_property

import numpy as np

from tickloom.llm.batches import lengths_to_offsets, row_indices, positions_in_row

# A codeword plus a bit offset of up to seven must fit in one 32-bit read.
MAX_CODE_BITS = 24


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal prefix code lengths of at most ``max_bits`` using package-merge.

    Ids that never occur get length 0. Ties are broken by id, so the result is deterministic.
    """
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used_ids) > 1 << max_bits:
        raise ValueError(
            f"{len(used_ids)} ids cannot be given codes of at most {max_bits} bits"
        )
    ids_by_count = used_ids[np.argsort(counts[used_ids], kind="stable")]
    leaves = counts[ids_by_count]
    packages = counts[:0]
    levels = []
    for _ in range(max_bits):
        weights = np.concatenate([leaves, packages])
        order = np.argsort(weights, kind="stable")
        levels.append(order < len(leaves))
        packages = weights[order[: len(order) // 2 * 2]].reshape(-1, 2).sum(axis=1)
    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(1, 2 * len(used_ids) - 2)
    for is_leaf in reversed(levels):
        n_selected_leaves = int(is_leaf[:n_selected].sum())
        lengths[ids_by_count[:n_selected_leaves]] += 1
        n_selected = 2 * (n_selected - n_selected_leaves)
    return lengths


def block_layout(offsets: np.ndarray, block_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index of each block of ids, as a ragged array with a row per document."""
    block_offsets = lengths_to_offsets(-(-np.diff(offsets) // block_size))
    return (
        offsets[row_indices(block_offsets)]
        + block_size * positions_in_row(block_offsets),
        block_offsets,
    )


class HuffmanCode:
    """A canonical Huffman code, with codewords assigned in order of length and then id."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths
        self._width = int(lengths.max(initial=1))
        used_ids = np.flatnonzero(lengths)
        self._in_order = used_ids[np.argsort(lengths[used_ids], kind="stable")]
        self._spans = 1 << (self._width - lengths[self._in_order].astype(np.int64))

    @cached_property
    def _words(self) -> np.ndarray:
        """The codeword of each id, left-aligned in 64 bits."""
        codewords = np.zeros(len(self.lengths), np.uint64)
        codewords[self._in_order] = lengths_to_offsets(self._spans)[:-1]
        return codewords << np.uint64(64 - self._width)

    @cached_property
    def _table(self) -> tuple[np.ndarray, np.ndarray]:
        """The decoding table, mapping the next ``_width`` bits to an id and its code length."""
        ids = np.repeat(self._in_order, self._spans).astype(np.uint32)
        ids = np.pad(ids, (0, (1 << self._width) - len(ids)))
        return ids, self.lengths[ids]

    def encode(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Encode each document, padded to a byte boundary.

        Return the encoded bytes, the byte offsets of the documents and the bit offset of each id.
        """
        ids = ids.astype(np.intp)
        lengths = self.lengths[ids]
        if not lengths.all():
            raise ValueError(
                "An id has no code; the ids changed after they were counted"
            )
        bit_offsets = lengths_to_offsets(lengths)
        byte_offsets = lengths_to_offsets((np.diff(bit_offsets[offsets]) + 7) >> 3)
        starts = bit_offsets[:-1] + np.repeat(
            (8 * byte_offsets - bit_offsets[offsets])[:-1], np.diff(offsets)
        )
        # Codewords never overlap, so addition acts as OR. Each may spill into the next 32 bits.
        buffer = np.zeros(byte_offsets[-1] // 4 + 1, np.uint64)
        np.add.at(
            buffer, starts >> 5, self._words[ids] >> (starts & 31).view(np.uint64)
        )
        stream = (buffer >> np.uint64(32)).astype(np.uint32)
        stream[1:] |= buffer[:-1].astype(np.uint32)
        return (
            stream.astype(">u4").view(np.uint8)[: byte_offsets[-1]],
            byte_offsets,
            starts,
        )

    def decode(
        self, data: np.ndarray, checkpoints: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Decode arbitrary blocks, given the starting bit offset and number of ids of each.

        Blocks are independent, so each step advances all of them with one vectorized table lookup.
        """
        table_ids, table_lengths = self._table
        padded = np.pad(data, (0, 4))
        windows = np.ndarray(len(data) + 1, ">u4", padded, strides=1).astype(np.uint32)
        longest_first = np.argsort(-sizes, kind="stable")
        bit_offsets = checkpoints.astype(np.int64)[longest_first]
        output_offsets = lengths_to_offsets(sizes)[longest_first]
        ids = np.empty(sizes.sum(), np.uint32)
        active_counts = len(sizes) - np.cumsum(np.bincount(sizes))[:-1]
        for step, n_active in enumerate(active_counts):
            pos = bit_offsets[:n_active]
            patterns = (windows[pos >> 3] >> (32 - self._width - (pos & 7))) & (
                len(table_ids) - 1
            )
            ids[output_offsets[:n_active] + step] = table_ids[patterns]
            pos += table_lengths[patterns]
        return ids
