"""Detect personal data (PII) with weak supervision, using only DataFrame functions.

Patterns extract candidate spans, and regex, gazetteer and context labelers vote on each.
Expectation-maximisation estimates labeler reliability per kind from their agreement, and a logistic
classifier trained on the resulting soft labels makes the final prediction.

Votes and features have low cardinality, so the models need only the corpus-wide count of each
combination: at most 12 * 3^5 * 2^6 counts. Spans stay nested in their document's row throughout.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    element_at,
    exp,
    flatten,
    format_string,
    get,
    greatest,
    inline,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from tickloom.functions.barrier import pushdown_barrier
from tickloom.llm import label_model
from tickloom.llm.batches import sanitize_text
from tickloom.llm.span_shapes import (
    IMPERSONAL_AFTER,
    IMPERSONAL_BEFORE,
    PERSONAL_AFTER,
    SPAN_PATTERNS,
    SpanPattern,
    any_word,
)
from tickloom.sources.scratch import materialize

LABELERS = ("format", "placeholder", "gazetteer", "words_before", "words_after")
BASE_KINDS = tuple(pattern.kind for pattern in SPAN_PATTERNS if pattern.base)

# Classifier features in addition to the votes, as (match field, regex) pairs.
_FEATURE_PATTERNS = (
    ("before", r"""["']\z"""),
    ("before", r"[:=]\W{0,3}\z"),
    ("before", r"(?:^|[.!?]\s|\n)\z"),
    ("before", r"[/#&?]\z"),
    ("after", r"^[/(=]"),
    ("value", r"^.{24}"),
)
_PLACEHOLDER_PATTERN = r"(?i)(\w)\1{5}|1234567|123-45-6789|dummy|placeholder"
_CONTEXT_CHARS = 32
_CANDIDATE_TYPE = (
    "struct<start long, shape int, end long, votes array<byte>, traits array<byte>>"
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``body`` uses it."""
    return transform(array(value), lambda bound: body(bound))[0]


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of an array of longs in O(n log n) by doubling the stride."""
    steps = sequence(lit(0), log2(size(values) + 1).cast("int"))

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(lit(2), step).cast("int")
        return transform(
            acc, lambda value, i: combine(value, coalesce(get(acc, i - stride), lit(0)))
        )

    return aggregate(steps, values, scan_step)


def _vote(is_negative: Column, is_positive: Column) -> Column:
    return when(is_negative, -1).when(is_positive, 1).otherwise(0)


def _labeler_votes(span_pattern: SpanPattern, match: Column) -> Column:
    """Return the votes for one match, in the order of ``LABELERS``."""
    value = match["value"]
    before = match["before"]
    after = match["after"]

    def preceded_by(words: str) -> Column:
        return before.rlike(any_word(words) + r"(?:\P{L}++\p{L}++){0,2}\P{L}*+\z")

    def followed_by(words: str) -> Column:
        return after.rlike(r"^[ ,(]{1,3}(?:was |is )?" + any_word(words))

    return array(
        _vote(~match["well_formed"], match["well_formed"]),
        _vote(value.rlike(_PLACEHOLDER_PATTERN), lit(False)),
        _vote(value.rlike(span_pattern.harmless), value.rlike(span_pattern.listed)),
        _vote(preceded_by(IMPERSONAL_BEFORE), preceded_by(span_pattern.cues)),
        _vote(followed_by(IMPERSONAL_AFTER), followed_by(PERSONAL_AFTER)),
    )


def _extract_candidates(span_pattern: SpanPattern, text: Column) -> Column:
    """Extract one pattern's candidate spans. Offsets are prefix sums of match and gap lengths."""

    def locate_matches(values: Column, gaps: Column) -> Column:
        lengths = transform(values, lambda value, i: length(gaps[i]) + length(value))
        return transform(
            _prefix_scan(lengths.cast("array<long>"), lambda left, right: left + right),
            lambda end, i: struct(
                end.alias("end"),
                values[i].alias("value"),
                span_pattern.check(values[i]).alias("well_formed"),
                F.right(gaps[i], lit(_CONTEXT_CHARS)).alias("before"),
                F.left(gaps[i + 1], lit(_CONTEXT_CHARS)).alias("after"),
            ),
        )

    def to_candidate(match: Column) -> Column:
        features = array(
            *(match[field].rlike(regex) for field, regex in _FEATURE_PATTERNS)
        )
        start = match["end"] - length(match["value"])
        pattern_id = lit(SPAN_PATTERNS.index(span_pattern))
        return struct(
            start,
            pattern_id,
            match["end"],
            _labeler_votes(span_pattern, match),
            features,
        ).cast(_CANDIDATE_TYPE)

    def build_candidates(values: Column) -> Column:
        matches = _let(
            split(text, span_pattern.pattern), lambda gaps: locate_matches(values, gaps)
        )
        if span_pattern.base:
            matches = F.filter(matches, lambda match: match["well_formed"])
        return when(size(values) > 0, transform(matches, to_candidate))

    return _let(
        regexp_extract_all(text, lit(span_pattern.pattern), 0), build_candidates
    )


def find_candidate_spans(docs: DataFrame, keep_text: bool = False) -> DataFrame:
    """Return ``doc_id`` and ``candidates``, an array of spans with offsets, votes and features."""
    text = col("text")
    rows = docs.select("doc_id", pushdown_barrier(sanitize_text()).alias("text"))
    rows = rows.withColumn("has_digit", pushdown_barrier(text.rlike("[0-9]")))
    per_pattern = []
    for pattern in SPAN_PATTERNS:
        prefilter = text.contains(pattern.needs) if pattern.needs else col("has_digit")
        per_pattern.append(when(prefilter, _extract_candidates(pattern, text)))
    candidates = sort_array(flatten(array_compact(array(*per_pattern))))
    return rows.select("doc_id", *["text"] * keep_text, candidates.alias("candidates"))


@dataclass(frozen=True)
class SpanClassifier:
    """Labeler reliabilities and logistic weights (intercept, votes, features) per span kind."""

    reliabilities: dict[str, dict[str, float]]
    weights: dict[str, list[float]]

    def chance(self, candidate: Column) -> Column:
        weights = lit([self.weights[pattern.kind] for pattern in SPAN_PATTERNS])[
            candidate["shape"]
        ]
        features = concat(array(lit(1)), candidate["votes"], candidate["traits"])
        products = zip_with(features, weights, lambda feature, weight: feature * weight)
        return 1 / (1 + exp(-aggregate(products, lit(0.0), lambda acc, x: acc + x)))


def train_classifier(candidates: DataFrame) -> SpanClassifier:
    """Fit the label model and the classifier. Candidates with no votes are negative examples."""
    grouped = (
        candidates.select(inline("candidates"))
        .groupBy("shape", "votes", "traits")
        .count()
    )
    rows = [
        [row.shape, row["count"], 1, *row.votes, *row.traits]
        for row in grouped.collect()
    ]
    table = np.array(sorted(rows), float).reshape(
        -1, 3 + len(LABELERS) + len(_FEATURE_PATTERNS)
    )
    reliabilities, weights = {}, {}
    for pattern_id, pattern in enumerate(SPAN_PATTERNS):
        examples = table[table[:, 0] == pattern_id]
        counts = examples[:, 1]
        features = examples[:, 2:]
        votes = examples[:, 3 : 3 + len(LABELERS)]
        accuracies = label_model.estimate_reliabilities(votes, counts)
        labels = label_model.posterior(votes, accuracies) * votes.any(axis=1)
        prior_weights = np.concatenate(
            [[0], label_model.log_odds(accuracies), np.zeros(len(_FEATURE_PATTERNS))]
        )
        reliabilities[pattern.kind] = dict(zip(LABELERS, accuracies.tolist()))
        weights[pattern.kind] = label_model.fit_soft_labels(
            features, labels, counts, prior_weights
        ).tolist()
    return SpanClassifier(reliabilities, weights)


def _max_preceding_ends(spans: Column) -> Column:
    """Return the maximum end offset of the spans preceding each span, then the overall maximum."""
    ends = concat(array(lit(0).cast("long")), spans["end"])
    return _prefix_scan(ends, lambda left, right: greatest(left, right))


def select_spans(
    candidates: Column, classifier: SpanClassifier, threshold: float
) -> Column:
    """Return all base spans, plus classifier-accepted spans not contained in an earlier span."""

    def score_candidate(candidate: Column) -> Column:
        return struct(
            lit([pattern.kind for pattern in SPAN_PATTERNS])[candidate["shape"]].alias(
                "kind"
            ),
            candidate["start"].alias("start"),
            candidate["end"].alias("end"),
            lit([pattern.base for pattern in SPAN_PATTERNS])[candidate["shape"]].alias(
                "base"
            ),
            classifier.chance(candidate).alias("chance"),
        )

    def drop_nested_spans(spans: Column) -> Column:
        def filter_spans(max_ends: Column) -> Column:
            return F.filter(
                spans, lambda span, i: span["base"] | (span["end"] > max_ends[i])
            )

        return _let(_max_preceding_ends(spans), filter_spans)

    scored = transform(candidates, score_candidate)
    accepted = F.filter(
        scored, lambda span: span["base"] | (span["chance"] >= threshold)
    )
    return _let(accepted, drop_nested_spans)


def find_personal_data(
    docs: DataFrame, threshold: float = 0.6, keep_text: bool = False
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for every row, using a classifier trained on ``docs``.

    A span has ``kind``, ``start`` and exclusive ``end`` in code points, ``base`` and ``chance``
    (the predicted probability). Spans are sorted by start, with ties in ``SPAN_PATTERNS`` order.
    Full texts are searched in near-linear time. A null or empty text has no spans. Rows are
    processed independently regardless of ``doc_id``, and duplicates all count in training. Extra
    columns are ignored, regardless of name. Empty input produces an empty result.
    """
    candidates = materialize(find_candidate_spans(docs, keep_text), "proposed-spans")
    spans = select_spans(col("candidates"), train_classifier(candidates), threshold)
    return candidates.withColumn("spans", pushdown_barrier(spans)).drop("candidates")


def redact(text: Column, spans: Column) -> Column:
    """Replace each span in the text with ``[kind]``. Overlapping spans share one placeholder."""

    def replace_spans(max_ends: Column, characters: Column) -> Column:
        def substring(start: Column, end: Column) -> Column:
            return array_join(F.slice(characters, start + 1, end - start), "")

        def render_segment(span: Column, i: Column) -> Column:
            segment = format_string(
                "%s[%s]", substring(max_ends[i], span["start"]), span["kind"]
            )
            return when(span["start"] >= max_ends[i], segment)

        tail = substring(element_at(max_ends, -1), size(characters))
        return concat(array_join(transform(spans, render_segment), ""), tail)

    characters = regexp_extract_all(text, lit("(?s)."), 0)
    redacted = _let(
        _max_preceding_ends(spans),
        lambda max_ends: _let(characters, partial(replace_spans, max_ends)),
    )
    return when(size(spans) > 0, redacted).otherwise(text)
