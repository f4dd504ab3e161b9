"""Detect test items in training documents using BM25 retrieval and n-gram overlap verification."""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    inline,
    lit,
    nullif,
    octet_length,
    pmod,
    regexp_extract,
    substr,
    xxhash64,
)

from tickloom.llm.batches import (
    derive_columns,
    document_id,
    lengths_to_offsets,
    row_indices,
    positions_in_row,
    to_binary,
    to_ragged,
    sanitize_text,
)
from tickloom.llm.bm25 import Bm25Index
from tickloom.llm.joins import content_key, without
from tickloom.llm.words import split_words
from tickloom.sources.scratch import materialize

_ASCII_TERMS = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
)
_MATCH_SCHEMA = (
    "item_id long, score double, question_overlap double, answer_overlap double, "
    "shared_terms long, verified boolean"
)


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for deciding whether a document contains a test item. Lengths are in terms.

    Items are indexed in chunks of at most ``part_terms``. Passages start every ``stride`` terms and
    overlap by one chunk, so each copied chunk is fully contained in some passage. A passage
    retrieves a chunk if it scores at least ``min_score`` of that chunk's BM25 self-score.

    A term of a retrieved item is shared if it is in an n-gram of length ``run_terms`` that also
    occurs in the passages' context. The item is verified if ``min_overlap`` of it is shared, or the
    same fraction of a question long enough to be indexed separately, or ``sure_terms`` in total.
    Overlaps below ``least_terms`` can occur by chance, so they count only if they cover the item.
    """

    part_terms: int = 32
    stride: int = 64
    min_score: float = 0.5
    run_terms: int = 4
    min_overlap: float = 0.6
    least_terms: int = 8
    sure_terms: int = 13
    apart_terms: int = 12
    index_bytes: int = 16 << 20

    def __post_init__(self):
        if not 0 < self.min_score < 1:
            raise ValueError("min_score must lie between 0 and 1")


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize texts into lowercase alphanumeric terms. Each Han character is a separate term."""
    texts = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"(\p{Han})|[^\0-~\pL\pM\pN]", r" \1 "
    )
    data, offsets = to_ragged(texts)
    normalized = np.frombuffer(data.tobytes().translate(_ASCII_TERMS), np.uint8)
    return split_words(to_binary(normalized, offsets).view(pa.string()))


def _iter_ngrams(terms: list[int], length: int) -> zip:
    return zip(*(terms[start:] for start in range(length)))


def _count_shared_terms(
    item_terms: np.ndarray, contexts: list[list[int]], ngram_size: int
) -> int:
    length = min(ngram_size, len(item_terms))
    ngrams = list(_iter_ngrams(item_terms.tolist(), length))
    unmatched = set(ngrams).difference(
        *(_iter_ngrams(terms, length) for terms in contexts)
    )
    starts = [start for start, ngram in enumerate(ngrams) if ngram not in unmatched]
    return len({start + offset for start in starts for offset in range(length)})


def _merge_context_ranges(
    starts: Iterable[int], before: int, after: int
) -> list[list[int]]:
    """Return context ranges around the positions, merging overlaps so no term is read twice."""
    merged = []
    for start in sorted(starts):
        if merged and start - before <= merged[-1][1]:
            merged[-1][1] = start + after
        else:
            merged.append([max(0, start - before), start + after])
    return merged


class ItemIndex:
    """An in-memory index for matching a bounded set of test items against texts."""

    def __init__(self, items: Sequence[Row], rule: LeakRule):
        texts = [text for item in items for text in (item.question, item.answer)]
        terms, offsets = split_terms(pa.array(texts, pa.string()))
        encoded = terms.dictionary_encode()
        self._rule = rule
        self._vocabulary = encoded.dictionary
        self._ids = [item.item_id for item in items]
        self._terms = encoded.indices.to_numpy()
        self._offsets = offsets
        chunks_by_item = [
            self._parts(*self._sides(item_idx)) for item_idx in range(len(items))
        ]
        self._item_of_part = row_indices(
            lengths_to_offsets(list(map(len, chunks_by_item)))
        )
        entries = [chunk for chunks in chunks_by_item for chunk in chunks]
        self._index = Bm25Index(entries, len(self._vocabulary), rule.min_score)

    def _sides(self, item_idx: int) -> tuple[np.ndarray, np.ndarray]:
        start, answer_start, stop = self._offsets[2 * item_idx : 2 * item_idx + 3]
        return self._terms[start:answer_start], self._terms[answer_start:stop]

    def _parts(self, question: np.ndarray, answer: np.ndarray) -> list[np.ndarray]:
        index_separately = min(len(question), len(answer)) >= self._rule.apart_terms
        return [
            chunk
            for terms in (
                [question, answer]
                if index_separately
                else [np.concatenate([question, answer])]
            )
            if len(terms) >= self._rule.run_terms
            for chunk in np.array_split(terms, -(-len(terms) // self._rule.part_terms))
        ]

    def _queries(
        self, terms: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        """Build one query per passage from its distinct in-vocabulary terms."""
        unknown_id = self._index.n_terms
        width = self._rule.stride + self._rule.part_terms
        padded = np.pad(terms, (0, width))
        queries = np.lib.stride_tricks.sliding_window_view(padded, width)[starts]
        queries[np.arange(width) >= (stops - starts)[:, None]] = unknown_id
        queries.sort(axis=1)
        queries[:, 1:][queries[:, 1:] == queries[:, :-1]] = unknown_id
        queries.sort(axis=1)
        return queries[:, (queries < unknown_id).any(axis=0)].astype(np.int64)

    def _verify(self, item_idx: int, score: float, contexts: list[list[int]]) -> tuple:
        rule, qa_terms = self._rule, self._sides(item_idx)
        sizes = [len(terms) for terms in qa_terms]
        shared_counts = [
            _count_shared_terms(terms, contexts, rule.run_terms) for terms in qa_terms
        ]
        overlaps = [
            count / size if size else None for count, size in zip(shared_counts, sizes)
        ]
        contains_item = sum(shared_counts) >= min(
            rule.sure_terms, rule.min_overlap * sum(sizes)
        )
        contains_question = (
            sizes[0] >= rule.apart_terms and overlaps[0] >= rule.min_overlap
        )
        meets_min_terms = sum(shared_counts) >= min(rule.least_terms, sum(sizes))
        verified = (contains_item or contains_question) and meets_min_terms
        return self._ids[item_idx], score, *overlaps, sum(shared_counts), verified

    def match(self, texts: pa.Array) -> list[list[tuple]]:
        """Return the items retrieved by each text's passages, with their verification results."""
        rule = self._rule
        words, offsets = split_terms(texts)
        terms = (
            pc.index_in(words, self._vocabulary)
            .fill_null(self._index.n_terms)
            .to_numpy()
        )
        passage_offsets = lengths_to_offsets(
            np.maximum(1, -((rule.part_terms - np.diff(offsets)) // rule.stride))
        )
        rows = row_indices(passage_offsets)
        starts = offsets[rows] + rule.stride * positions_in_row(passage_offsets)
        stops = np.minimum(starts + rule.stride + rule.part_terms, offsets[rows + 1])

        retrieved = defaultdict(dict)
        for passage, chunk, score in self._index.search(
            self._queries(terms, starts, stops)
        ):
            row = rows[passage]
            scores = retrieved[row, self._item_of_part[chunk]]
            start = starts[passage] - offsets[row]
            scores[start] = max(score, scores.get(start, 0))

        matches = [[] for _ in range(len(texts))]
        for (row, item_idx), scores in retrieved.items():
            doc_terms, margin = terms[offsets[row] : offsets[row + 1]], sum(
                map(len, self._sides(item_idx))
            )
            ranges = _merge_context_ranges(
                scores, margin, rule.stride + rule.part_terms + margin
            )
            contexts = [doc_terms[first:stop].tolist() for first, stop in ranges]
            matches[row].append(self._verify(item_idx, max(scores.values()), contexts))
        return matches


def split_question_answer(text: Column) -> list[Column]:
    """Split text into question and answer columns.

    The split is after the last question mark followed by more text, or else before the last
    sentence. A single sentence is treated as a question with an empty answer.
    """
    patterns = (r"(?s)^.*\?(?=\s++\S)", r"(?s)^.*(?:[.!](?=\s++\S)|\S(?=\n\s*+\S))")
    candidates = [
        nullif(regexp_extract(text, pattern, 0), lit("")) for pattern in patterns
    ]
    question = coalesce(*candidates, text)
    return [
        question.alias("question"),
        substr(text, F.length(question) + 1).alias("answer"),
    ]


def _find_matches(docs: DataFrame, items: DataFrame, rule: LeakRule) -> DataFrame:
    if not {"question", "answer"} <= set(items.columns):
        items = items.select(
            "item_id", *split_question_answer(col("text").cast("string"))
        )
    qa_cols = sanitize_text("question"), sanitize_text("answer")
    items = materialize(
        items.select(col("item_id").cast("long"), *qa_cols).distinct(), "items"
    )
    n_bytes = items.agg(
        F.sum(octet_length("question") + octet_length("answer") + 64)
    ).first()[0]
    n_shards = (n_bytes or 0) // rule.index_bytes + 1
    texts = docs.select(document_id(), content_key("text"), sanitize_text())

    def search_shard(shard: int) -> DataFrame:
        in_shard = pmod(xxhash64(*items.columns), lit(n_shards)) == shard
        index = ItemIndex(sorted(items.where(in_shard).collect(), key=repr), rule)
        schema = f"matches array<struct<{_MATCH_SCHEMA}>>"
        matches = derive_columns(
            texts, "text", lambda batch: [index.match(batch)], schema
        )
        return materialize(
            matches.select("doc_id", "content_key", inline("matches")), "matches"
        )

    return reduce(DataFrame.union, map(search_shard, range(n_shards)))


def find_leaks(
    docs: DataFrame, items: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return one row per verified (document, test item) match, with its best score and overlaps.

    ``items`` has an ``item_id`` and either ``question`` and ``answer`` or one ``text``. The index
    is sent to the executors, so documents are never shuffled. If the items exceed ``index_bytes``,
    the index is sharded; each shard has its own term statistics and its own document scan.

    Every passage of every text is a query, ignoring case and punctuation. Null texts are treated as
    empty and never match. The overlap of an empty question or answer is null. Items shorter than
    one n-gram are indistinguishable from ordinary text and never match. Items are deduplicated, but
    each matching row of ``docs`` is reported regardless of ``doc_id``. Extra columns of any name
    are ignored. If either input is empty, so is the result.
    """
    return (
        _find_matches(docs, items, rule)
        .where("verified")
        .drop("content_key", "verified")
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop the rows flagged by ``find_leaks``, preserving all columns."""
    return without(docs, _find_matches(docs, items, rule).where("verified"), ["text"])
