"""Exact token counts for every prefix of a text, for truncation without re-tokenizing.

Truncating a text changes the tokens near the cut, and a longer prefix can have fewer tokens than a
shorter one, so token offsets cannot determine what fits a token budget. This module uses dynamic
programming instead: a token sequence is a valid BPE encoding if and only if every adjacent pair is.
The encoding of a prefix is therefore the encoding of a shorter prefix followed by that of the
remaining suffix, provided the two tokens at the boundary form a valid pair.
"""

import re
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, left, lit
from tokenizers import Tokenizer

from tickloom.llm.batches import (
    derive_columns,
    document_id,
    lengths_to_offsets,
    pack,
    to_ragged,
    unpack,
    sanitize_text,
)
from tickloom.llm.tokenizing import (
    PieceCache,
    is_plain_byte_bpe,
    cache_per_worker,
    read_tokenizer,
)

# Byte-level vocabularies map non-printable Latin-1 bytes to code points starting at U+0100.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_CODE_POINT = {
    byte: 0x100 + index for index, byte in enumerate(_NON_PRINTABLE_BYTES)
}

# Contractions that form one pre-token when complete, but two without their last letter.
_CONTRACTIONS = (b"'re", b"'ve", b"'ll")
_LATIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")
_TAIL_CACHE_SIZE = 1 << 18


class PrefixCounter:
    """Computes the token count of every byte prefix of a text piece."""

    def __init__(self, tokenizer: Tokenizer):
        self._model = tokenizer.model
        self._splitter = tokenizer.pre_tokenizer
        special_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        special_pattern = "|".join(
            map(re.escape, sorted(special_tokens, key=len, reverse=True))
        )
        self._special = re.compile(f"({special_pattern or '(?!)'})")
        self._encode = lru_cache(_TAIL_CACHE_SIZE)(self._token_lengths)
        self._shapes: dict[tuple[int, ...], tuple[int, ...]] = {}
        # For each prefix of the most recent word: its token count and its last token's offset.
        self._word = b""
        self._counts = [0]
        self._starts = [0]

    def _token_lengths(self, data: bytes) -> tuple[int, ...]:
        tokens = self._model.tokenize(
            data.decode("latin-1").translate(_BYTE_TO_CODE_POINT)
        )
        lengths = tuple([len(token.value) for token in tokens])
        return self._shapes.setdefault(lengths, lengths)

    def of_word(self, word: bytes) -> list[int]:
        """Return one pre-token's prefix counts, reusing those shared with the previous word."""
        counts = self._counts
        starts = self._starts
        encode = self._encode
        n_cached = 1
        for prev_byte, byte in zip(self._word, word):
            if prev_byte != byte:
                break
            n_cached += 1
        del counts[n_cached:], starts[n_cached:]
        self._word = word
        for end in range(n_cached, len(word) + 1):
            prev_end, split = end - 1, starts[-1]
            suffix_lens = encode(word[split:end])
            while split and split + suffix_lens[0] != prev_end:
                start = starts[split]
                if encode(word[start : split + suffix_lens[0]]) == (
                    split - start,
                    suffix_lens[0],
                ):
                    break
                prev_end, split = split, start
                suffix_lens = encode(word[split:end])
            counts.append(counts[split] + len(suffix_lens))
            starts.append(end - suffix_lens[-1])
        return counts[1:]

    def _of_ordinary_text(self, text: str) -> list[int]:
        # ``total`` counts the tokens of all complete pre-tokens; ``prev_total`` omits the last one.
        counts, prev_word, prev_total, total = [0], "", 0, 0
        for _, (start, stop) in self._splitter.pre_tokenize_str(text):
            word = text[start:stop].encode()
            pos = len(counts) - 1
            word_counts = self.of_word(word)
            counts += [total + count for count in word_counts]
            if word in _CONTRACTIONS:
                counts[pos + 2] = total + 2
            # The last character of a whitespace run is split off only if more text follows.
            run = prev_word + text[start]
            if (
                prev_word
                and run.isspace()
                and len(self._splitter.pre_tokenize_str(run)) == 1
            ):
                counts[pos + len(text[start].encode())] = (
                    prev_total + self.of_word(run.encode())[-1]
                )
            prev_word, prev_total, total = (
                text[start:stop],
                total,
                total + word_counts[-1],
            )
        return counts[1:]

    def of_piece(self, piece: bytes) -> list[int]:
        text = piece.decode()
        if _LATIN_WORD.fullmatch(text):
            return self.of_word(piece)
        *parts, tail = self._special.split(text)
        counts = [0]
        for ordinary, special in zip(parts[::2], parts[1::2]):
            # An incomplete special token is tokenized as ordinary text.
            base_count, ordinary_count = (
                counts[-1],
                [0, *self._of_ordinary_text(ordinary)][-1],
            )
            counts += [
                base_count + count
                for count in self._of_ordinary_text(ordinary + special)
            ]
            counts[-1] = base_count + ordinary_count + 1
        return counts[1:] + [
            counts[-1] + count for count in self._of_ordinary_text(tail)
        ]

    def steps(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token count delta at each byte of each piece."""
        order = pc.sort_indices(pieces).to_numpy()
        sorted_pieces = pieces.take(order)
        offsets = to_ragged(sorted_pieces)[1]
        piece_counts = map(self.of_piece, sorted_pieces.to_numpy(zero_copy_only=False))
        counts = np.fromiter(chain.from_iterable(piece_counts), np.int32, offsets[-1])
        deltas = np.diff(counts, prepend=0)
        deltas[offsets[:-1]] = counts[offsets[:-1]]
        by_piece = pa.ListArray.from_arrays(
            offsets.astype(np.int32), pa.array(deltas, pa.int16())
        )
        return by_piece.take(np.argsort(order))


def build_prefix_tables(
    docs: DataFrame, tokenizer_path: str | None = None, keep_text: bool = False
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``prefix_table`` for every row.

    ``prefix_table`` stores the token count after each code point in compressed form; query it with
    ``count_prefix_tokens`` or ``max_prefix_length``. The tokenizer must be byte-level BPE. Special
    tokens in the text count as one token each, and none are added. Null text is treated as empty
    and has no tokens. Runtime is linear in text length, even without whitespace. Rows are processed
    independently, regardless of ``doc_id``. Extra columns are ignored, regardless of their names.
    Empty input produces an empty result.
    """
    definition = read_tokenizer(tokenizer_path)
    if not is_plain_byte_bpe(definition):
        raise ValueError(
            "Prefix counts need a byte-level BPE tokenizer without normalization"
        )
    get_cache = cache_per_worker(
        docs.sparkSession,
        definition,
        lambda tokenizer: PieceCache(PrefixCounter(tokenizer).steps),
    )

    def process_batch(texts: pa.Array) -> tuple[np.ndarray, list[int], list[bytes]]:
        deltas, offsets = get_cache().expand(texts)
        is_char_start = (to_ragged(texts)[0] & 0xC0) != 0x80
        is_char_end = np.append(is_char_start[1:], True)[: len(deltas)]
        counts = np.cumsum(deltas, dtype=np.int32)[is_char_end]
        deltas = np.diff(counts, prepend=np.int32(0)).astype(np.int16)
        tables = np.split(
            deltas, lengths_to_offsets(pc.utf8_length(texts).to_numpy())[1:-1]
        )
        return (
            np.diff(offsets),
            [int(table.sum()) for table in tables],
            list(map(pack, tables)),
        )

    passthrough_cols = [sanitize_text()] if keep_text else []
    input_df = docs.select(
        document_id(), *passthrough_cols, sanitize_text().alias("input")
    )
    schema = "n_bytes long, n_tokens long, prefix_table binary"
    return derive_columns(input_df, "input", process_batch, schema)


def decode_prefix_counts(prefix_table: bytes) -> np.ndarray:
    """Return the token count of ``text[:i]`` for every ``i`` from 0 through ``len(text)``."""
    return lengths_to_offsets(unpack(prefix_table, np.int16))


def _query_prefix_table(
    lookup: Callable[[np.ndarray, int], int], prefix_table: Column, arg: Column | int
) -> Column:
    @arrow_udf("long")
    def lookup_udf(tables: pa.Array, args: pa.Array) -> pa.Array:
        results = [
            (
                None
                if packed is None or n is None or n < 0
                else int(lookup(decode_prefix_counts(packed), n))
            )
            for packed, n in zip(tables.to_pylist(), args.to_pylist())
        ]
        return pa.array(results, pa.int64())

    return lookup_udf(prefix_table, lit(arg).cast("long"))


def count_prefix_tokens(prefix_table: Column, n_chars: Column | int) -> Column:
    """Count the tokens in the first ``n_chars`` code points; null if ``n_chars`` is negative."""
    return _query_prefix_table(
        lambda counts, n: counts[min(n, len(counts) - 1)], prefix_table, n_chars
    )


def max_prefix_length(prefix_table: Column, budget: Column | int) -> Column:
    """Return the length in code points of the longest prefix with at most ``budget`` tokens.

    The result is null if ``budget`` is negative.
    """
    return _query_prefix_table(
        lambda counts, n: np.flatnonzero(counts <= n)[-1], prefix_table, budget
    )


def truncate(text: Column, prefix_table: Column, budget: Column | int) -> Column:
    """Return the longest prefix of the text that encodes to at most ``budget`` tokens."""
    return left(text, max_prefix_length(prefix_table, budget).cast("int"))
