"""Tests for prefix token counts, compared with tokenizing each prefix separately."""

import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, explode, lit

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import to_tuples
from tickloom.llm import prefix_counts
from tickloom.llm.tokenizing import PieceCache, pretokenize

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 　᠎",
    *"'re 'll 've 's ' r l e a aa the ing tion A É é ß 漢 🙂 0 12 . , ! ) # <| |>".split(),
    "<|endoftext|>",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=25).map(
    "".join
)


def _reference_prefix_counts(tokenizer, text: str) -> list[int]:
    return [len(tokenizer.encode(text[:end])) for end in range(len(text) + 1)]


@pytest.fixture(scope="module")
def small_cache(tokenizer) -> PieceCache:
    return PieceCache(prefix_counts.PrefixCounter(tokenizer).steps, slot_bits=7)


@settings(max_examples=600, deadline=None, database=None)
@given(TEXTS)
def test_prefix_counts_match_reference(tokenizer, small_cache, text):
    deltas, _ = small_cache.expand(pa.array([text]))
    counts = [deltas[: len(text[:end].encode())].sum() for end in range(len(text) + 1)]
    assert counts == _reference_prefix_counts(tokenizer, text)


@settings(max_examples=600, deadline=None, database=None)
@given(TEXTS)
def test_pretokenize_preserves_token_ids(tokenizer, text):
    pieces = pretokenize(pa.array([text]))[0].cast(pa.string()).to_pylist()
    token_ids = [
        token_id for piece in pieces for token_id in tokenizer.encode(piece).ids
    ]
    assert token_ids == tokenizer.encode(text).ids


def test_prefix_tables_handle_edge_cases_and_duplicate_ids(spark, tokenizer):
    texts = [*EDGE_CASE_TEXTS, generate_text(60, 1), "a" * 300 + " " * 200 + "ab" * 100]
    rows = [*enumerate(texts), (None, "no id"), (3, "one")]
    actual = to_tuples(
        prefix_counts.build_prefix_tables(documents(spark, rows), keep_text=True)
    )
    assert sorted(row[1] for row in actual) == sorted(text or "" for _, text in rows)
    for _, text, n_bytes, n_tokens, prefix_table in actual:
        expected = _reference_prefix_counts(tokenizer, text)
        assert prefix_counts.decode_prefix_counts(prefix_table).tolist() == expected
        assert (n_bytes, n_tokens) == (len(text.encode()), expected[-1])


def test_counts_long_texts_without_truncation(spark, tokenizer):
    texts = [
        generate_text(150_000, 2),
        "".join(filter(str.isalpha, generate_text(30_000, 3))),
        "漢字" * 20_000,
    ]
    prefix_df = prefix_counts.build_prefix_tables(documents(spark, enumerate(texts)))
    prefix_count = prefix_counts.count_prefix_tokens(col("prefix_table"), 20_001)
    expected = [
        tuple(map(len, tokenizer.encode_batch([text, text[:20_001]]))) for text in texts
    ]
    assert sorted(to_tuples(prefix_df.select("n_tokens", prefix_count))) == sorted(
        expected
    )


def test_truncate_returns_longest_prefix_within_budget(spark, tokenizer):
    text = "The international understanding of responsibility"
    counts = _reference_prefix_counts(tokenizer, text)
    assert counts != sorted(counts)
    prefix_df = prefix_counts.build_prefix_tables(
        documents(spark, [(1, text)]), keep_text=True
    )
    budgets_df = prefix_df.withColumn(
        "budget", explode(lit([None, -1, 0, 1, 2, 3, 4, 99]))
    )
    truncated = prefix_counts.truncate(col("text"), col("prefix_table"), col("budget"))
    for budget, actual in to_tuples(budgets_df.select("budget", truncated)):
        valid_ends = [
            end for end, n in enumerate(counts) if budget is not None and n <= budget
        ]
        assert actual == (text[: max(valid_ends)] if valid_ends else None)


def test_handles_empty_input_and_rejects_unsupported_tokenizer(spark):
    assert prefix_counts.build_prefix_tables(documents(spark, [])).isEmpty()
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with pytest.raises(ValueError, match="byte-level"):
        prefix_counts.build_prefix_tables(documents(spark, []), tokenizer_path)
