"""Test the corpus pipeline end to end, and compare queries with their SQL equivalents."""

import zlib
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
)
from tests.support import assert_matches_sql, connect_duckdb, to_tuples, write_parquet
from tickloom.llm import queries, queries_sql
from tickloom.sources.scratch import materialize

# A synthetic benchmark item.
BENCHMARK_ITEM = generate_text(40, 999)


@pytest.fixture
def tables(tmp_path) -> str:
    items = [(0, BENCHMARK_ITEM), (1, None), (2, generate_text(30, 998))]
    write_parquet(tmp_path / "benchmark.parquet", items, "item_id long, text string")
    return str(tmp_path)


def test_each_stage_drops_exactly_the_expected_rows(spark, tables, tokenizer):
    clean = [(n, generate_text(80 + 3 * n, n), "en", "abc"[n % 3]) for n in range(150)]
    clean += [
        (None, generate_text(90, 500), None, None),
        (150, generate_text(40_000, 501), "en", "a"),
    ]
    low_quality = [
        *EDGE_CASE_TEXTS,
        "spam and eggs " * 40,
        generate_text(100, 502).replace(" ", "### "),
    ]
    duplicates = [
        clean[50][1],
        clean[50][1].replace("the", "THE"),
        replace_random_words(clean[60][1], 5, 0),
    ]
    dropped_by_stage = {
        "quality": [(n, text, "en", "a") for n, text in enumerate(low_quality, 200)],
        "near_duplicates": [
            (n, text, "en", "b") for n, text in enumerate(duplicates, 300)
        ]
        + clean[:2],
        "decontamination": [
            (
                400,
                f"{generate_text(200, 503)} {BENCHMARK_ITEM} {generate_text(50, 504)}",
                "en",
                "c",
            )
        ],
    }
    expected_counts = Counter(
        clean + [row for rows in dropped_by_stage.values() for row in rows]
    )
    docs = documents(spark, expected_counts.elements())
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, tables), name)
        actual_counts = Counter(row[:4] for row in to_tuples(docs))
        expected_counts -= Counter(dropped_by_stage.get(name, ()))
        assert docs.columns == columns and (
            actual_counts == expected_counts or name == "mixing"
        )
    assert set(actual_counts) < set(clean) and 1 < max(actual_counts.values()) <= 3

    def compute_checksum(text: str) -> int:
        return zlib.crc32(np.array(tokenizer.encode(text).ids + [2], "<u4"))

    encoded = to_tuples(corpus_pipeline.STAGES[-1][1](spark, docs, tables))
    expected_checksums = Counter(
        (row[0], compute_checksum(row[1])) for row in actual_counts.elements()
    )
    assert Counter((row[0], row[3]) for row in encoded) == expected_checksums


def test_pipeline_handles_empty_input(spark, tables):
    documents(spark, []).write.parquet(f"{tables}/documents.parquet")
    result = corpus_pipeline.run(spark, tables)
    assert (
        result.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
        and result.isEmpty()
    )


@pytest.mark.parametrize(
    "rows", [[], [(None, None, None, None)] * 2], ids=["empty", "all_null"]
)
def test_queries_handle_empty_and_all_null_input(spark, tables, rows):
    documents(spark, rows).write.parquet(f"{tables}/documents.parquet")
    expected_by_query = {
        queries.adaptive_quality: (None, 0, 0, 0, 0, 0, True, False, "base"),
        queries.near_duplicate_components: (None, 0, None, True),
        queries.entropy_balanced_mix: (None, 0, 0, 0.0, 0, None, 0.0, 0),
        queries.token_counts: (None, 0, 0, False, 0),
        queries.backoff_scores: (None, 0, 0.0, 0, 0, None),
    }
    for query, row in expected_by_query.items():
        assert to_tuples(query(spark, tables)) == [row] * len(rows)
    assert queries.benchmark_leaks(spark, tables).isEmpty()
    token_spans = to_tuples(
        queries.huffman_token_files(spark, tables).select("start", "n_tokens")
    )
    assert sorted(token_spans) == [(start, 1) for start in range(len(rows))]


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.near_duplicate_components, queries_sql.NEAR_DUPLICATE_COMPONENTS),
        (queries.warc_revisits, queries_sql.WARC_REVISITS),
        (queries.backoff_scores, queries_sql.BACKOFF_SCORES),
    ],
    ids=["near_duplicate_components", "warc_revisits", "backoff_scores"],
)
def test_queries_match_reference_sql(spark, sample_dir, query, statement):
    with connect_duckdb(sample_dir) as connection:
        assert assert_matches_sql(query(spark, sample_dir), connection, statement) > 0
