"""Tokenize text with the ``tokenizers`` library, caching the result for each distinct piece.

Byte-level BPE never merges across pre-tokenizer boundaries. Texts are split at those boundaries
into roughly word-sized pieces, and each worker caches the pieces it has encoded. This produces the
same ids as encoding the full text, at a fraction of the cost.
"""

import json
import os
from collections.abc import Callable
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from tickloom.llm.batches import (
    derive_columns,
    document_id,
    lengths_to_offsets,
    to_binary,
    to_ragged,
    sanitize_text,
)
from tickloom.llm.words import HASH_MULTIPLIER, extend

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Pieces this long rarely repeat. The masks select the head and tail bytes of shorter pieces.
_LONG_PIECE_BYTES = 16
_HEAD_MASKS = np.array(
    [256 ** min(n, 8) - 1 for n in range(_LONG_PIECE_BYTES + 1)], np.uint64
)
_TAIL_MASKS = np.array(
    [256 ** min(max(n - 8, 0), 7) - 1 for n in range(_LONG_PIECE_BYTES + 1)], np.uint64
)

# The tokenizer is fastest on short phrases, so uncached pieces are concatenated where it is safe.
_PIECES_PER_PHRASE = 24

# A piece can start at whitespace after non-whitespace, or at punctuation after a letter.
_SPACE, _PUNCTUATION = b" \t\n\r", b'.,;:!?)"#$%&*'
_LETTERS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
_START_BYTE_CLASSES = bytes(
    (byte in _SPACE) + 2 * (byte in _PUNCTUATION) for byte in range(256)
)
_PRECEDING_BYTE_CLASSES = bytes(
    (byte > 0x20) + 2 * (byte in _LETTERS) for byte in range(256)
)


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer's JSON, by default from ``$TOKENIZER_DIR/byte_bpe_50k.json``."""
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                "Name a tokenizer file, or set TOKENIZER_DIR to the folder of one"
            )
        path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return Path(path).read_text(encoding="utf-8")


def is_plain_byte_bpe(tokenizer_json: str) -> bool:
    """Return whether the tokenizer is byte-level BPE with no feature that spans pieces."""
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        model.get("type") == "BPE"
        and not any(map(model.get, unsupported))
        and config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            any(map(token.get, ("single_word", "lstrip", "rstrip")))
            or any(token["content"].encode().translate(_START_BYTE_CLASSES))
            for token in config["added_tokens"]
        )
    )


def cache_per_worker[T](
    spark: SparkSession, tokenizer_json: str, factory: Callable[[Tokenizer], T]
) -> Callable[[], T]:
    """Return a getter for ``factory(tokenizer)``, which is evaluated once per worker process.

    Workers reuse a broadcast value across tasks, so it doubles as a cache for the result.
    """
    broadcast_state = spark.sparkContext.broadcast({"definition": tokenizer_json})

    def get_or_create() -> T:
        state = broadcast_state.value
        if "built" not in state:
            tokenizer = Tokenizer.from_str(state["definition"])
            tokenizer.no_truncation()
            tokenizer.no_padding()
            state["built"] = factory(tokenizer)
        return state["built"]

    return get_or_create


def _find_safe_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a ``len(data) + 1`` mask of UTF-8 byte offsets that no token can span."""
    raw = data.tobytes()
    start_classes = np.frombuffer(raw.translate(_START_BYTE_CLASSES), np.uint8)
    preceding_classes = np.frombuffer(raw.translate(_PRECEDING_BYTE_CLASSES), np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = start_classes[1:] & preceding_classes[:-1]
    # In UTF-8, every non-ASCII whitespace character starts with 0xC2 or 0xE1-0xE3.
    is_boundary[2:] &= data[:-1] != 0xC2
    is_boundary[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    return is_boundary


def pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into pieces and return the flattened pieces with per-text offsets."""
    data, offsets = to_ragged(texts)
    is_boundary = _find_safe_boundaries(data)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary(data, boundaries), np.searchsorted(boundaries, offsets)


def _pack_piece_keys(pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pack each piece into two uint64s: its first 15 bytes, then a length byte capped at 16."""
    data, offsets = to_ragged(pieces)
    uint64_windows = np.ndarray(len(data) + 8, "<u8", np.pad(data, (0, 16)), strides=1)
    starts = offsets[:-1]
    lengths = np.minimum(np.diff(offsets), _LONG_PIECE_BYTES)
    heads = uint64_windows[starts] & _HEAD_MASKS[lengths]
    tails = uint64_windows[starts + 8] & _TAIL_MASKS[lengths]
    return heads, tails | lengths.view(np.uint64) << np.uint64(56)


class PieceCache:
    """Direct-mapped cache for a function that maps pieces to lists of numbers.

    Only short pieces are cached. Each hashes to one slot, and a collision evicts the old entry.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.ListArray], slot_bits: int = 20
    ):
        self._compute = compute
        self._shift = np.uint64(64 - slot_bits)
        self._results = compute(pa.array([], pa.binary()))
        # Each slot stores (key head, key tail, result row index). Empty slots are all zeros.
        self._slots = np.zeros((1 << slot_bits, 3), np.uint64)

    def expand(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated results for each text's pieces as a ragged array."""
        pieces, offsets = pretokenize(texts)
        rows = self._rows_of(pieces)
        results = self._results.take(rows)
        if (
            len(self._results) > len(self._slots)
            or self._results.nbytes > self._slots.nbytes
        ):
            self._slots[:] = 0
            self._results = self._compute(pieces[:0])
        return results.values.to_numpy(), results.offsets.to_numpy()[offsets].astype(
            np.int64
        )

    def _rows_of(self, pieces: pa.Array) -> np.ndarray:
        heads, tails = _pack_piece_keys(pieces)
        slots = (extend(heads, tails) * HASH_MULTIPLIER >> self._shift).view(np.int64)
        cached_heads, cached_tails, rows = self._slots.take(slots, axis=0).T
        misses = np.flatnonzero((cached_heads != heads) | (cached_tails != tails))
        uncached = pieces.take(misses).dictionary_encode()
        rows[misses] = len(self._results) + uncached.indices.to_numpy()
        self._results = pa.concat_arrays(
            [self._results, self._compute(uncached.dictionary)]
        )
        cacheable = misses[tails[misses] >> np.uint64(56) < _LONG_PIECE_BYTES]
        self._slots[slots[cacheable]] = np.column_stack(
            [heads[cacheable], tails[cacheable], rows[cacheable]]
        )
        return rows


def _build_cached_encoder(dtype: np.dtype, tokenizer: Tokenizer) -> Callable:
    vocabulary = tokenizer.get_vocab()
    token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
    token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        token_bytes[token_id] = len(token.content.encode())
    encode = partial(tokenizer.encode_batch_fast, add_special_tokens=False)

    def encode_pieces(pieces: pa.Array) -> pa.ListArray:
        data, offsets = to_ragged(pieces)
        is_phrase_boundary = ~_find_safe_boundaries(data)[offsets]
        is_phrase_boundary[::_PIECES_PER_PHRASE] = True
        phrases = (
            to_binary(data, offsets[is_phrase_boundary]).cast(pa.string()).to_pylist()
        )
        ids = np.fromiter(
            chain.from_iterable(encode([text])[0].ids for text in phrases), dtype
        )
        starts = np.searchsorted(lengths_to_offsets(token_bytes[ids]), offsets)
        return pa.ListArray.from_arrays(starts.astype(np.int32), ids)

    return PieceCache(encode_pieces).expand


def _build_full_text_encoder(dtype: np.dtype, tokenizer: Tokenizer) -> Callable:
    def encode_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return np.fromiter(chain.from_iterable(ids), dtype), lengths_to_offsets(
            list(map(len, ids))
        )

    return encode_texts


def tokenize(
    docs: DataFrame, tokenizer_path: str | None = None, end_id: int | None = None
) -> tuple[DataFrame, np.dtype]:
    """Tokenize each row, returning a DataFrame of ``doc_id`` and ``ids`` and the token id dtype.

    ``ids`` is a binary column with the tokens of the full text, followed by ``end_id`` if given.
    Null text is treated as empty. No special tokens are added, but any that appear literally in the
    text are encoded to their ids.
    """
    tokenizer_json = read_tokenizer(tokenizer_path)
    max_id = max(end_id or 0, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    dtype = np.dtype("<u2" if max_id < 1 << 16 else "<u4")
    factory = (
        _build_cached_encoder
        if is_plain_byte_bpe(tokenizer_json)
        else _build_full_text_encoder
    )
    get_encoder = cache_per_worker(
        docs.sparkSession, tokenizer_json, partial(factory, dtype)
    )

    def encode(texts: pa.Array) -> list[pa.Array]:
        ids, offsets = get_encoder()(texts)
        if end_id is not None:
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
        return [to_binary(ids, offsets)]

    texts = docs.select(document_id(), sanitize_text())
    return derive_columns(texts, "text", encode, "ids binary"), dtype
