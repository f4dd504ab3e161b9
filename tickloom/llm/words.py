"""Split text into words on ASCII whitespace, and hash words and n-grams."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tickloom.llm.batches import lengths_to_offsets

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# 2^64 divided by the golden ratio: an odd multiplier that mixes bits well.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words and return the flattened words with per-text offsets."""
    trimmed = pc.ascii_trim_whitespace(texts)
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return words.flatten(), lengths_to_offsets(
        pc.list_value_length(words).fill_null(0).to_numpy()
    )


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like ``split_words``, but return a 64-bit hash in place of each word."""
    words, offsets = split_words(texts)
    encoded = words.cast(pa.binary()).dictionary_encode()
    unique_words = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
    )
    return hashes[encoded.indices.to_numpy()], offsets


def extend(prefix_hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Combine the hash of each word sequence with the hash of its next word."""
    mixed = prefix_hashes >> np.uint64(32)
    mixed ^= prefix_hashes
    mixed *= HASH_MULTIPLIER
    mixed += word_hashes
    return mixed


def hash_ngrams(
    word_hashes: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, ...]:
    """Return the hash and start index of every word n-gram that lies within a single text."""
    is_valid_start = np.ones(len(word_hashes), bool)
    hashes = word_hashes
    for step in range(1, n):
        hashes = extend(hashes[:-1], word_hashes[step:])
        is_valid_start[offsets[offsets >= step] - step] = False
    starts = np.flatnonzero(is_valid_start)
    return hashes[starts], starts
