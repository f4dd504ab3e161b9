"""Quality filtering with adaptive thresholds per language and source.

Typical values vary by group: code has many symbols, and Finnish has long words. A document is
therefore rejected if it falls outside the Tukey fences, based on the interquartile range (IQR), of
its own language and source. Unlike a percentile cutoff, this drops nothing from a group that has no
outliers.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, struct, try_divide, when

from tickloom.llm import quantile_sketch
from tickloom.llm.batches import (
    count_per_row,
    derive_columns,
    document_id,
    row_indices,
    flag_run_starts,
    to_ragged,
    sanitize_text,
)
from tickloom.llm.joins import broadcast_if_small, content_key, null_safe_join, without
from tickloom.llm.words import extend, hash_ngrams, hash_words
from tickloom.sources.scratch import materialize

GROUP_KEYS = ("lang", "source")
_CONTENT_COLUMNS = (*GROUP_KEYS, "text")
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SYMBOLS, _WHITE_SPACE = b"#*$%&|<>", b" \t\n\x0b\x0c\r"
_REPEAT_WINDOW = 3


@dataclass(frozen=True)
class Ratio:
    """A quality metric defined as the ratio of two document counts. High outliers are rejected.

    ``least_spread`` is a lower bound on the IQR. It applies, for example, when most documents in a
    group have no symbols or are duplicates.
    """

    name: str
    numerator: str
    denominator: str
    least_spread: float
    may_be_low: bool = True

    def value(self) -> Column:
        return try_divide(self.numerator, self.denominator)


@dataclass(frozen=True)
class QualityRules:
    """Settings for two fixed base rules and for fences ``reach`` IQRs beyond the quartiles.

    A group with fewer than ``min_group`` documents falls back to its language's fences. If the
    language is also too small, the corpus-wide fences are used.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    reach: float = 3.0
    min_group: int = 50
    ratios: Sequence[Ratio] = (
        Ratio("word_length", "word_chars", "n_words", 0.6, may_be_low=False),
        Ratio("symbols", "n_symbols", "n_words", 0.04),
        Ratio("repeated_lines", "n_dup_lines", "n_lines", 0.15),
        Ratio("repeated_words", "n_repeat_words", "n_words", 0.13),
    )


def _count_bytes(texts: pa.Array, target_bytes: bytes) -> np.ndarray:
    data, offsets = to_ragged(texts)
    mask = data.tobytes().translate(bytes(byte in target_bytes for byte in range(256)))
    return count_per_row(np.frombuffer(mask, bool), offsets)


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count the non-blank lines in each text, and how many of them duplicate an earlier line."""
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.not_equal(pc.ascii_ltrim_whitespace(lines.flatten()), "")
    rows = pc.list_parent_indices(lines).filter(has_word).to_numpy()
    codes = lines.flatten().filter(has_word).dictionary_encode().indices.to_numpy()
    line_keys = np.sort(rows << 32 | codes)
    dup_rows = line_keys[~flag_run_starts(line_keys)] >> 32
    return np.bincount(rows, minlength=len(texts)), np.bincount(
        dup_rows, minlength=len(texts)
    )


def _count_repeated_words(words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    ngram_hashes, starts = hash_ngrams(words, offsets, _REPEAT_WINDOW)
    ngram_hashes = extend(ngram_hashes, row_indices(offsets)[starts].view(np.uint64))
    sorted_keys = np.sort(ngram_hashes)
    is_dup = pc.is_in(
        pa.array(ngram_hashes), pa.array(sorted_keys[~flag_run_starts(sorted_keys)])
    )
    mask = np.zeros(len(words), bool)
    mask[
        starts[is_dup.to_numpy(zero_copy_only=False), None] + np.arange(_REPEAT_WINDOW)
    ] = True
    return count_per_row(mask, offsets)


def _compute_text_counts(texts: pa.Array) -> list[np.ndarray]:
    words, offsets = hash_words(texts)
    word_chars = pc.utf8_length(texts).to_numpy() - _count_bytes(texts, _WHITE_SPACE)
    n_lines, n_dup_lines = _count_lines(texts)
    n_symbols = _count_bytes(texts, _SYMBOLS)
    n_repeat_words = _count_repeated_words(words, offsets)
    return [
        np.diff(offsets),
        word_chars,
        n_symbols,
        n_dup_lines,
        n_repeat_words,
        n_lines,
    ]


def measure(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Compute quality counts over each document's full text and flag base rule failures."""
    group_cols = [col(name).cast("string").alias(name) for name in GROUP_KEYS]
    texts = docs.select(
        document_id(), *group_cols, content_key(*_CONTENT_COLUMNS), sanitize_text()
    )
    schema = ", ".join(f"{name} long" for name in (*_COUNT_COLUMNS, "n_lines"))
    too_short = col("n_words") < rules.min_words
    repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col("n_words")
    return derive_columns(texts, "text", _compute_text_counts, schema).withColumn(
        "base_failed", too_short | repetitive
    )


def sketch_ratios(
    metrics: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Build a quantile sketch per language, source and ratio.

    Sketches from multiple corpora can be combined with a union.
    """
    ratio_cols = [ratio.value().alias(ratio.name) for ratio in rules.ratios]
    valid_df = metrics.where(~col("base_failed")).select(*GROUP_KEYS, *ratio_cols)
    unpivoted_df = valid_df.unpivot(list(GROUP_KEYS), None, "ratio", "value")
    return quantile_sketch.sketch(unpivoted_df, [*GROUP_KEYS, "ratio"], col("value"))


def _compute_fences(
    sketches: DataFrame, keys: Sequence[str], rules: QualityRules, output_col: str
) -> DataFrame:
    """Compute a struct of all fences per key, or null if the key has too few documents."""
    merged = quantile_sketch.merge(sketches, [*keys, "ratio"])
    quartiles = quantile_sketch.quantiles(
        merged, [*keys, "ratio"], {"q1": 0.25, "q3": 0.75}
    )
    fences = []
    for ratio in rules.ratios:
        margin = rules.reach * greatest(col("q3") - col("q1"), lit(ratio.least_spread))
        lower_fence = lit(0.0) if ratio.may_be_low else col("q1") - margin
        for prefix, fence in (("min", lower_fence), ("max", col("q3") + margin)):
            ratio_fence = F.max(when(col("ratio") == ratio.name, fence))
            fences.append(ratio_fence.alias(f"{prefix}_{ratio.name}"))
    has_min_docs = F.max("count") >= (rules.min_group if keys else 1)
    return quartiles.groupBy(*keys).agg(
        when(has_min_docs, struct(*fences)).alias(output_col)
    )


def compute_thresholds(
    sketches: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute ``min_<ratio>`` and ``max_<ratio>`` for each language and source with a sketch."""
    group_fences = _compute_fences(sketches, GROUP_KEYS, rules, "own")
    language_fences = _compute_fences(sketches, ["lang"], rules, "of_language")
    corpus_fences = _compute_fences(sketches, [], rules, "overall").scalar()
    effective_fences = coalesce("own", "of_language", corpus_fences).alias("fences")
    joined = null_safe_join(group_fences, language_fences, ["lang"])
    return joined.select(*GROUP_KEYS, effective_fences).select(*GROUP_KEYS, "fences.*")


def _apply_quality_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    metrics = materialize(measure(docs, rules), "quality-counts")
    sketches = materialize(sketch_ratios(metrics, rules), "quality-sketches")
    thresholds = broadcast_if_small(
        materialize(compute_thresholds(sketches, rules), "quality-thresholds")
    )
    reason = when(col("base_failed"), "base")
    for ratio in rules.ratios:
        in_range = ratio.value().between(
            col(f"min_{ratio.name}"), col(f"max_{ratio.name}")
        )
        reason = reason.when(~in_range, ratio.name)
    joined = null_safe_join(metrics, thresholds, GROUP_KEYS, "left")
    return joined.withColumns({"kept": reason.isNull(), "reason": reason})


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return each row's quality counts, ``base_failed``, ``kept`` and the first rule it fails.

    ``word_chars`` counts code points in words, ``n_symbols`` the characters ``#*$%&|<>``,
    ``n_dup_lines`` the non-blank lines that duplicate an earlier line, and ``n_repeat_words`` the
    words covered by repeated trigrams. Counts cover the full text, regardless of length.

    Documents that fail the base rules are excluded when computing thresholds. Null or empty text
    has no words and fails. A null language or source forms its own group. Thresholds are inclusive.
    Every row is counted and evaluated, even with a duplicate or null ``doc_id``. Extra columns are
    ignored, regardless of their names. Empty input produces an empty result.
    """
    return _apply_quality_rules(docs, rules).select(
        "doc_id", *_COUNT_COLUMNS, "base_failed", "kept", "reason"
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, preserving all input columns."""
    return without(
        docs, _apply_quality_rules(docs, rules).where(~col("kept")), _CONTENT_COLUMNS
    )
