"""Test block-max WAND against exhaustive scoring, and leak detection on synthetic items."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
)
from tests.support import assert_same_rows, connect_duckdb, make_dataframe, to_tuples
from tickloom.llm import queries
from tickloom.llm.bm25 import Bm25Index
from tickloom.llm.decontamination import (
    LeakRule,
    drop_contaminated,
    find_leaks,
    split_question_answer,
)

ITEMS_SCHEMA = "item_id long, question string, answer string"


@pytest.mark.parametrize("threshold", [0.11, 0.33, 0.77])
def test_search_matches_exhaustive_scoring(threshold):
    rng, n_terms = np.random.default_rng(0), 400
    entries = [rng.zipf(1.3, rng.integers(1, 30)) % n_terms for _ in range(700)]
    query_terms = [
        set(rng.zipf(1.3, 40) % n_terms) | set(entries[10 * n][:15]) for n in range(60)
    ]
    query_terms.append(set())
    doc_freq = Counter(term for entry in entries for term in set(entry))
    avg_length = np.mean([len(entry) for entry in entries])

    expected = []
    for entry_id, entry in enumerate(entries):
        length_norm = 1.2 * (0.25 + 0.75 * len(entry) / avg_length)
        weights = {
            term: math.log(1 + (700.5 - doc_freq[term]) / (doc_freq[term] + 0.5))
            * tf
            / (tf + length_norm)
            for term, tf in Counter(entry).items()
        }
        for query_id, terms in enumerate(query_terms):
            score = sum(weights.get(term, 0) for term in terms) / sum(weights.values())
            if score >= threshold:
                expected.append((query_id, entry_id, float(score)))
    query_matrix = np.array(
        [[*terms, *[n_terms] * (60 - len(terms))] for terms in query_terms]
    )
    actual = list(Bm25Index(entries, n_terms, threshold).search(query_matrix))
    assert assert_same_rows(actual, expected) > 20


def test_search_skips_most_blocks_of_large_index(monkeypatch):
    rng = np.random.default_rng(0)
    n_terms = 50_000
    visited_blocks = []
    entries = [
        np.append(np.arange(10), rng.integers(10, n_terms, 15)) for _ in range(20_000)
    ]
    index = Bm25Index(entries, n_terms, 0.5)
    original_walk = Bm25Index._walk

    def walk_spy(self, terms, block_starts):
        visited_blocks.extend(block_starts)
        return original_walk(self, terms, block_starts)

    monkeypatch.setattr(Bm25Index, "_walk", walk_spy)
    query_terms = [np.unique(entry)[:22] for entry in entries[::4]]
    actual = [
        (query_id, entry_id)
        for query_id, entry_id, _ in index.search(np.array(query_terms))
    ]
    assert sorted(actual) == [
        (query_id, 4 * query_id) for query_id in range(len(query_terms))
    ]
    assert len(visited_blocks) < 1.1 * len(query_terms)


def test_verifies_very_long_item_in_full(spark):
    long_text = generate_text(150_000, 0)
    docs = documents(
        spark, [(1, f"{generate_text(500, 1)} {long_text}"), (2, generate_text(500, 1))]
    )
    actual = find_leaks(
        docs, make_dataframe(spark, [(7, long_text, None)], ITEMS_SCHEMA)
    )
    assert to_tuples(actual.select("doc_id", "item_id", "shared_terms")) == [
        (1, 7, 150_000)
    ]


@pytest.mark.parametrize("rule", [LeakRule(), LeakRule(index_bytes=8000)])
def test_detects_injected_items_without_false_positives(spark, rule):
    items = [
        (n, generate_text(25, 1000 + n), generate_text(14, 2000 + n)) for n in range(40)
    ]
    items += [
        (40, generate_text(300, 1), None),
        (41, "Which planet has the tallest volcano?", "Mars"),
    ]
    items += [
        (42, "Yes", "No"),
        (43, None, None),
        (None, "世界上最高的山峰是哪一座", "珠峰"),
        items[0],
    ]

    def format_item(item_id: int) -> str:
        return f"{items[item_id][1]} {items[item_id][2]}"

    leaks = [
        (
            n,
            f"{generate_text(n, n)} {format_item(n % 40)} {generate_text(50, -n)}",
            n % 40,
        )
        for n in range(130)
    ]
    leaks += [
        (200, format_item(1).upper().replace(" ", " — ").replace(".", "!"), 1),
        (201, replace_random_words(format_item(2), 3, 0), 2),
        (202, f"{generate_text(90, 5)} {items[3][1]}", 3),
        (203, f"{generate_text(200_000, 6)} {format_item(4)}", 4),
        (204, " ".join(items[40][1].split()[100:170]), 40),
        (205, "Q: which planet has the tallest volcano? Answer: Mars.", 41),
        (206, "问世界上最高的山峰是哪一座？答珠峰。", None),
        (None, format_item(5), 5),
        *[(207, format_item(6), 6)] * 2,
    ]
    reordered = " ".join(sorted(format_item(7).split()))
    clean = [
        *EDGE_CASE_TEXTS,
        reordered,
        "Yes No",
        "Mars has the tallest volcano",
        generate_text(5000, 7),
    ]
    clean = [*enumerate(clean, 300), (207, "the same id"), (None, "no id")]
    docs = documents(spark, [row[:2] for row in leaks] + clean)
    items_df = make_dataframe(spark, items, ITEMS_SCHEMA)

    actual = find_leaks(docs, items_df, rule)
    assert_same_rows(
        actual.select("doc_id", "item_id"),
        [(doc_id, item_id) for doc_id, _, item_id in leaks],
    )
    overlaps = {row[0]: row[3:5] for row in to_tuples(actual)}
    assert (overlaps[0], overlaps[202], overlaps[205]) == ((1, 1), (1, 0), (1, 1))
    assert overlaps[204] == (pytest.approx(70 / 300), None)
    assert_same_rows(drop_contaminated(docs, items_df, rule), documents(spark, clean))


def test_splits_item_text_into_question_and_answer(spark):
    cases = [
        ("Why? Really? Yes. No.", "Why? Really?", " Yes. No."),
        ("One. Two. Three.\n", "One. Two.", " Three.\n"),
        ("2 + 2\n4", "2 + 2", "\n4"),
        ("Only this?", "Only this?", ""),
        (None, None, None),
    ]
    actual = make_dataframe(spark, cases, "text string").select(
        "text", *split_question_answer(col("text"))
    )
    assert_same_rows(actual, cases)


def test_empty_benchmark_yields_no_leaks(spark):
    assert find_leaks(
        documents(spark, enumerate(EDGE_CASE_TEXTS)),
        make_dataframe(spark, [], ITEMS_SCHEMA),
    ).isEmpty()


def test_sample_leaks_match_substring_search(spark, sample_dir):
    reference_sql = """
        SELECT doc_id, item_id FROM documents d
        JOIN benchmark b ON contains(upper(d.text), upper(b.text))
    """
    with connect_duckdb(sample_dir) as connection:
        actual = queries.benchmark_leaks(spark, sample_dir).select("doc_id", "item_id")
        assert assert_same_rows(actual, connection.sql(reference_sql).fetchall()) > 0
