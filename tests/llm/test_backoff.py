"""Test Stupid Backoff scores against a Counter-based reference implementation."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    lower_ascii,
    generate_text,
    extract_words,
)
from tests.support import assert_same_rows, to_tuples
from tickloom.llm.backoff import BackoffModel, score_documents


def _grams(words: tuple, order: int) -> Counter:
    ends = range(1, len(words) + 1)
    return Counter(
        words[end - n : end] for end in ends for n in range(min(order, end) + 1)
    )


def _reference_scores(
    rows: list[tuple], model: BackoffModel, train_sources: set
) -> list[tuple]:
    texts = [tuple(extract_words(lower_ascii(row[1]))) for row in rows]
    counts_by_doc = [
        _grams(text if row[3] in train_sources else (), model.order)
        for row, text in zip(rows, texts)
    ]
    totals = Counter()
    for counts in counts_by_doc:
        totals.update(counts)
    results = []
    for row, words, doc_counts in zip(rows, texts, counts_by_doc):

        def count(ngram: tuple, doc_counts: Counter = doc_counts) -> int:
            return (
                totals[ngram] - doc_counts[ngram]
                if totals[ngram] >= model.min_count or not ngram
                else 0
            )

        score = n_backoffs = n_unknown = 0
        for end in range(1, len(words) + 1):
            ngram = words[max(0, end - model.order) : end]
            while ngram and not count(ngram):
                ngram, n_backoffs = ngram[1:], n_backoffs + 1
            score += math.log10(
                count(ngram) / count(ngram[:-1]) if ngram else 1 / (count(()) + 1)
            )
            n_unknown += not ngram
        score += n_backoffs * math.log10(model.penalty)
        perplexity = 10 ** (-score / len(words)) if words else None
        results.append(
            (row[0], len(words), float(score), n_backoffs, n_unknown, perplexity)
        )
    return results


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(0)
    texts = [
        " ".join(rng.choices("a B b c d e f g".split(), k=n % 25)) for n in range(80)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        generate_text(30_000, 0),
        generate_text(500, 1),
        "x y z " * 9,
        *["of the same"] * 40,
    ]
    doc_rows = [
        (n, text, None, ("web", "books", None)[n % 3]) for n, text in enumerate(texts)
    ]
    return [*doc_rows, doc_rows[7], (None, "a b c", None, "web")]


def test_score_matches_hand_computed_example(spark):
    docs = documents(spark, enumerate(["a b c z", "a b d", "b c"]))
    # Estimated from the other two documents: P(a) = 1/5, P(b | a) = 1 and P(c | b) = 1/2.
    expected = math.log10(1 / 5 * 1 * (0.4 * 1 / 2) * (0.4**3 * 1 / 6))
    scored = to_tuples(score_documents(docs).where("doc_id = 0"))
    assert_same_rows(scored, [(0, 4, expected, 4, 1, 10 ** (-expected / 4))])


def test_leave_one_out_scores_match_reference(spark, rows):
    scored = score_documents(documents(spark, rows))
    assert_same_rows(
        scored, _reference_scores(rows, BackoffModel(), {"web", "books", None})
    )


def test_scores_match_reference_with_small_fan_out_and_source_filter(spark, rows):
    model = BackoffModel(order=4, min_count=1, block_bytes=10_000, fan_out_bits=2)
    scored = score_documents(documents(spark, rows), model, col("source") == "books")
    assert_same_rows(scored, _reference_scores(rows, model, {"books"}))


@pytest.mark.parametrize("texts", [[], ["alone"], ["a b", "a"]])
def test_handles_corpora_below_min_count(spark, texts):
    rows = [(n, text, None, None) for n, text in enumerate(texts)]
    model = BackoffModel(min_count=5)
    assert_same_rows(
        score_documents(documents(spark, rows), model),
        _reference_scores(rows, model, {None}),
    )
