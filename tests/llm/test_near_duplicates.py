"""Test connected components, the Hamming join and near-duplicate detection against brute force."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    components,
    documents,
    replace_random_words,
    lower_ascii,
    generate_text,
    extract_words,
)
from tests.support import assert_same_rows, make_dataframe, to_tuples
from tickloom.llm.components import EDGE_SCHEMA, connected_components
from tickloom.llm.group_links import find_spanning_edges
from tickloom.llm.hamming_join import MultiIndex, find_hamming_clusters
from tickloom.llm.near_duplicates import NearDuplicateRule, find_duplicate_components


def _without_roots(labels: dict[int, int]) -> list[tuple[int, int]]:
    return [(node, root) for node, root in labels.items() if node != root]


def _shingles(text: str | None) -> set[tuple]:
    words = extract_words(lower_ascii(text))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def test_finds_components_when_edges_exceed_task_limit(spark):
    nodes = random.Random(0).sample(range(-50, 500), 90)
    edges = list(zip(nodes[:20], nodes[1:21])) + [
        (nodes[30], neighbor) for neighbor in nodes[31:70]
    ]
    edges += [*combinations(nodes[70:75], 2), (nodes[80], nodes[80]), edges[0][::-1]]
    actual = connected_components(
        make_dataframe(spark, edges, EDGE_SCHEMA), task_links=1
    )
    assert_same_rows(actual, _without_roots(components(nodes, edges)))


def test_hamming_join_finds_all_pairs_within_radius(spark):
    index = MultiIndex(chunks=4, width=5, errors=2)
    rng = np.random.default_rng(0)
    signatures = list(rng.integers(0, 256, (40, index.symbols), np.uint8))
    for i, base in enumerate(signatures[:40]):
        # Worst case: every chunk but one has more mismatches than the index allows.
        mismatches = np.roll([3, 3, 3, 2 + i % 2], i // 2)
        flip_mask = np.concatenate(
            [rng.permutation(index.width) < count for count in mismatches]
        )
        signatures.append(base ^ flip_mask.astype(np.uint8))
    pairs = combinations(range(len(signatures)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (signatures[a] != signatures[b]).sum() <= index.radius
    ]
    signatures_df = make_dataframe(
        spark, enumerate(map(bytes, signatures)), "id long, signature binary"
    )
    expected = _without_roots(components(range(len(signatures)), edges))
    assert assert_same_rows(find_hamming_clusters(signatures_df, index), expected) == 20


def test_large_cluster_emits_about_one_edge_per_member(spark):
    index = MultiIndex(chunks=2, width=3)
    near_duplicates = [
        (7, n, bytes([0, 0, 0, 0, n % 256, n // 256])) for n in range(10, 3010)
    ]
    # Id 0 matches nothing, id 1 matches a single near duplicate, and id 2 matches id 1.
    outliers = [(7, 0, b"\x09" * 6), (7, 1, b"\1\1\1\0\5\7"), (7, 2, b"\1\1\1\1\5\7")]
    members = make_dataframe(
        spark, outliers + near_duplicates, "group long, id long, item binary"
    )
    edges = to_tuples(find_spanning_edges(members, index.within_radius, block_rows=100))
    assert len(edges) < 1.01 * len(near_duplicates)
    labels = components([row[1] for row in outliers + near_duplicates], edges)
    assert labels.pop(0) == 0 and set(labels.values()) == {1}


def test_avoids_all_pairs_comparison_for_templated_pages(spark):
    def make_page(n_shared: int, page_id: int, n_unique: int) -> set[int]:
        return {*range(n_shared), *range(1000 * page_id, 1000 * page_id + n_unique)}

    pages = [make_page(170, page_id, 25) for page_id in range(1, 600)]
    # Near duplicates of two pages, a pair at exactly 0.85 Jaccard, and a page just below that.
    pages += [
        make_page(170, 5, 24),
        make_page(160, 6, 25),
        make_page(170, 700, 15),
        make_page(170, 701, 15),
    ]
    pages += [make_page(170, 702, 16)]
    # In a second group, the bare template connects pages too dissimilar to match directly.
    other_pages = [
        make_page(170, page_id, 28 + page_id % 5) for page_id in range(1, 100)
    ] + [make_page(170, 0, 0)]
    shingles = dict(enumerate(pages + other_pages))
    rows = [
        (int(n < len(pages)), n, np.array(sorted(shingles[n]), "u8").tobytes())
        for n in shingles
    ]
    rule = NearDuplicateRule()
    n_comparisons = spark.sparkContext.accumulator(0)

    def match_spy(left, right):
        n_comparisons.add(len(left) * len(right))
        return rule.linked(left, right)

    members = make_dataframe(spark, rows, "group long, id long, item binary")
    edges = to_tuples(find_spanning_edges(members, match_spy, 10, rule.loners))
    expected = [
        (a, b)
        for (group_a, a, _), (group_b, b, _) in combinations(rows, 2)
        if group_a == group_b
        and 85 * (len(shingles[a]) + len(shingles[b]))
        <= 185 * len(shingles[a] & shingles[b])
    ]
    assert (
        components(shingles, edges) == components(shingles, expected)
        and len(expected) == 3 + 59
    )
    assert n_comparisons.value < 10 * len(shingles)


def test_signature_distance_estimates_jaccard_distance():
    rule = NearDuplicateRule()
    texts = [generate_text(200, seed) for seed in range(300)]
    near_duplicates = [
        replace_random_words(text, 3, seed) for seed, text in enumerate(texts)
    ]
    signatures = [
        rule.sign(pa.array(batch))[2].to_pylist() for batch in (texts, near_duplicates)
    ]
    hamming_dist = np.array(
        [sum(a != b for a, b in zip(*pair)) for pair in zip(*signatures)]
    )
    shingle_pairs = zip(map(_shingles, texts), map(_shingles, near_duplicates))
    jaccard_dist = np.array([len(a ^ b) / len(a | b) for a, b in shingle_pairs])
    z_scores = (hamming_dist - 126 * jaccard_dist) / np.sqrt(
        126 * jaccard_dist * (1 - jaccard_dist)
    )
    assert abs(z_scores.mean()) < 0.2 and 0.85 < z_scores.std() < 1.15


def test_duplicate_components_match_brute_force(spark, no_broadcasts):
    rng = random.Random(1)
    unique_words = [f"w{i}" for i in range(24)]
    variants = [generate_text(150, 0)]
    for seed in range(60):
        variants.append(
            replace_random_words(rng.choice(variants), rng.randint(1, 4), seed)
        )
    shared_prefix = generate_text(70, 1)
    long_text = generate_text(60_000, 2)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *variants,
        *[variants[5]] * 20,
        *(
            f"{shared_prefix} {generate_text(rng.randint(1, 40), seed)}"
            for seed in range(100, 125)
        ),
        # The first pair shares 17 of 20 shingles (exactly 0.85); the second shares only 16 of 19.
        " ".join(unique_words),
        " ".join(unique_words[:21]),
        " ".join(reversed(unique_words[:23])),
        " ".join(reversed(unique_words[:20])),
        "two words",
        "É A",
        "é a",
        "a b " * 50,
        "b a " * 9,
        long_text,
        replace_random_words(long_text, 300, 3),
    ]
    text_by_id = dict(zip(rng.sample(range(-99, 10**6), len(texts)), texts))
    shingles = {doc_id: _shingles(text) for doc_id, text in text_by_id.items()}
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if 0
        < 85 * (len(shingles[a]) + len(shingles[b]))
        <= 185 * len(shingles[a] & shingles[b])
    ]
    labels = components(shingles, edges)
    expected = [
        (node, len(shingles[node]), root, node == root) for node, root in labels.items()
    ]

    duplicate_id = next(
        doc_id for doc_id, text in text_by_id.items() if text == "two words"
    )
    edge_case_rows = [
        (duplicate_id, "two words"),
        (duplicate_id, "a lesser text"),
        (None, "one"),
        (None, "one"),
    ]
    docs = documents(spark, [*text_by_id.items(), *edge_case_rows])
    actual = find_duplicate_components(docs, NearDuplicateRule(block_rows=8))
    assert_same_rows(actual, expected + [(None, 1, None, True)] * 2)
