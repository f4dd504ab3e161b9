"""Test source targets against a reference allocation, and the entropy-balanced sampling rates."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, extract_words
from tests.support import make_dataframe, to_tuples
from tickloom.llm.mixing import MixRule, mix_sources, plan_mix


def _reference_source_targets(
    sizes: dict, weights: dict, budget: float, cap: int
) -> dict:
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining = budget - sum(capped.values())
        targets = {
            source: remaining * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        over_cap = {
            name: cap * sizes[name]
            for name in uncapped
            if targets[name] > cap * sizes[name]
        }
        if not over_cap:
            return capped | targets
        capped |= over_cap


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(0)
    counts = {
        "B": 9,
        "Z": 300,
        "a": 2500,
        "b": 450,
        "c": 0,
        "é": 200,
        "\U0001f600": 600,
        None: 300,
    }
    sources = [source for source, count in counts.items() for _ in range(count)]
    records = [
        ("w " * int(rng.lognormvariate(4, 1)), "en", source) for source in sources
    ]
    records += [(text, None, "a") for text in [*EDGE_CASE_TEXTS, "w " * 40_000]] + [
        (None, None, "c")
    ]
    records += [("a copy of one text", "en", "Z")] * 1000
    doc_rows = [(doc_id, *row) for doc_id, row in enumerate(records)]
    return [*doc_rows, doc_rows[20], (None, "no id", None, "b")]


@pytest.fixture(scope="module")
def plan(spark, rows):
    return plan_mix(documents(spark, rows), (5, 2, 1))


def test_sampled_word_counts_match_source_targets(plan, rows):
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(extract_words(text))
    sorted_sources = [*sorted(source for source in sizes if source), None]
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    targets = _reference_source_targets(sizes, weights, sizes.total(), 3)
    assert targets["B"] == 3 * sizes["B"] and targets["a"] < sizes["a"] / 4

    plan_rows = plan.collect()
    sampled_words = Counter()
    expected_words = Counter()
    input_counts = Counter(
        (doc_id, len(extract_words(text))) for doc_id, text, *_ in rows
    )
    assert Counter(row[:2] for row in plan_rows) == input_counts
    for row in plan_rows:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken == row.copies * row.size and abs(row.copies - row.rate) < 1
        assert 0 <= row.copies <= 3 * bool(row.size)
        sampled_words[row.source] += row.taken
        expected_words[row.source] += row.rate * row.size
    assert expected_words == pytest.approx(targets, rel=1e-6)
    assert sampled_words == pytest.approx(targets, rel=0.005)


def test_rates_are_exponentially_tilted_by_size(plan):
    unclipped = plan.where("size >= 40 AND rate > 0 AND rate < 3").toPandas()
    for _, group in unclipped.groupby("source", dropna=False):
        tilts = np.log(group.rate) / group["size"]
        np.testing.assert_allclose(tilts, tilts.median(), rtol=0.04)


def test_physical_plan_has_no_python_or_rdd_operators(plan, capsys):
    plan.explain()
    assert not re.search("Python|Arrow|RDD", capsys.readouterr().out)


def test_mix_matches_plan_regardless_of_input_order(spark, plan, rows, no_broadcasts):
    docs = documents(spark, rows[::-1])
    mixed = mix_sources(docs, (5, 2, 1))
    planned_copies = Counter()
    for doc_id, copies in to_tuples(plan.select("doc_id", "copies")):
        planned_copies[doc_id] += copies
    copies = to_tuples(mixed)
    assert Counter(row[0] for row in copies) == +planned_copies
    assert mixed.columns == docs.columns and set(copies) <= set(to_tuples(docs))


def test_accepts_weights_as_dataframe(spark, rows):
    weight_rows = [
        ("a", 3.0),
        (None, 1.0),
        ("b", float("nan")),
        ("Z", -1.0),
        ("unknown", 9.0),
    ]
    weights_df = make_dataframe(spark, weight_rows, "source string, weight double")
    plan_df = plan_mix(documents(spark, rows), weights_df, MixRule(share=0.1, cap=1))
    totals = to_tuples(plan_df.groupBy("source").sum("size", "taken"))
    budget = 0.1 * sum(size for _, size, _ in totals)
    sampled_words = {source: n_words for source, _, n_words in totals if n_words}
    assert sampled_words == pytest.approx(
        {"a": 0.75 * budget, None: 0.25 * budget}, rel=0.005
    )
