"""Test base PII spans against reference regexes, and the models on unseen examples.

All names, addresses, numbers and keys in this file are synthetic.
"""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_same_rows, to_tuples, write_parquet
from tickloom.llm import label_model, personal_data, queries


def _digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def _passes_luhn(value: str) -> bool:
    digits = _digits(value)[::-1]
    total = sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 14 <= len(digits) <= 19 and total % 10 == 0


BASE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", _passes_luhn),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(_digits(value)) <= 15,
    ),
}


def _expected_base_row(text: str | None) -> tuple:
    spans = sorted(
        (match.start(), rank, f"{pii_type}:{match.start()}:{match.end()}")
        for rank, (pii_type, (pattern, is_valid)) in enumerate(BASE_DETECTORS.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )
    serialized = ",".join(span[2] for span in spans)
    counts = [sum(span[1] == rank for span in spans) for rank in range(4)]
    return *counts, hashlib.sha256(serialized.encode()).hexdigest()


def test_base_spans_match_reference_regexes(spark, tmp_path):
    rng = random.Random(0)
    fragments = (
        "a Z _ % @ a@b .c . . - + +1 ( ) 0 7 25 256 .1.2 0000000000 4111 🙂 é".split()
    )
    fragments += [
        " ",
        " ",
        "\n",
        "1.2.3.4",
        "4242 4242-4242 4242",
        "+44 (20) 7946-0958",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f+g@h.i",
        "1.2.3.4.5.6.7.8 999.1.1.1.1 00000000000000000001.2.3.255",
        "+4111111111111111@1.2.3.4 +30569309025904",
        "🙂 1.2.3.4 x" * 20_000,
        *("".join(rng.choices(fragments, k=30)) for _ in range(1500)),
    ]
    rows = [*enumerate(texts), (None, "a@b.c"), *[(-1, "9.9.9.9")] * 2]
    write_parquet(tmp_path / "documents.parquet", rows, DOCUMENTS_SCHEMA)
    actual = to_tuples(queries.personal_data_spans(spark, str(tmp_path)))
    assert_same_rows(
        [row[:-1] for row in actual],
        [(doc_id, *_expected_base_row(text)) for doc_id, text in rows],
    )
    for *_, digest, spans in actual:
        base_spans = ",".join(
            span for span in spans.split(",") if span.split(":")[0] in BASE_DETECTORS
        )
        assert hashlib.sha256(base_spans.encode()).hexdigest() == digest


REDACTIONS = {
    "Dear Maria Gonzalez, thanks": "Dear [name], thanks",
    "we met Dr. Quorin Velt today": "we met Dr. [name] today",
    "and Ansel Korvath said so": "and [name] said so",
    'token = "9f8a7c6b5d4e3f2a1b0c9d8e7f6a5b4c"': 'token = "[secret]"',
    "call (415) 555-0199 now": "call [local_phone] now",
    "🙂 ssn 219-09-9999": "🙂 ssn [national_id]",
    "to DE89 3704 0044 0532 0130 00.": "to [iban].",
    "account no. 48291057 was born 1984-03-02": "account no. [account] was born [birth_date]",
    "at 12 Linden Tree Road": "at [address]",
    "4012888888881881 or x@y.org, 8.8.4.4": "[card] or [email], [ip]",
    "+30569309025904!": "[phone]!",
}
NON_PII_TEXTS = [
    "the General Public License applies",
    "the Velt Korvath of old",
    "commit 9f8a7c6b5d4e3f2a1b0c9d8e7f6a5b4c",
    "order 48291057 of 73829104 bytes on 2024-03-02",
    "part 000-12-3456 and DE00 3704 0044 0532 0130 01",
    "a" * 300_000 + "@",
    "1" * 300_000,
    "1 " * 150_000,
    "@" + "a." * 150_000,
    *EDGE_CASE_TEXTS,
    *(generate_text(300, seed) for seed in range(30)),
]


def test_classifier_detects_pii_without_false_positives(spark):
    docs = documents(spark, enumerate([*REDACTIONS, *NON_PII_TEXTS]))
    spans_df = personal_data.find_personal_data(docs, keep_text=True)
    redacted_df = spans_df.select(
        "text", personal_data.redact(col("text"), col("spans"))
    )
    assert {
        text: redacted for text, redacted in to_tuples(redacted_df) if redacted != text
    } == REDACTIONS


def test_label_model_recovers_reliabilities_and_beats_majority_vote_on_holdout():
    rng = np.random.default_rng(0)
    true_reliabilities = np.array([0.97, 0.85, 0.62, 0.6, 0.58])
    y_true = rng.choice([-1, 1], 40_000)
    is_correct = rng.random((40_000, 5)) < true_reliabilities
    votes = (
        np.where(is_correct, 1, -1) * y_true[:, None] * (rng.random((40_000, 5)) < 0.7)
    )
    features = np.column_stack(
        [np.ones(40_000), votes, rng.random(40_000) < 0.5 + 0.3 * y_true]
    )
    patterns, counts = np.unique(features[:30_000], axis=0, return_counts=True)

    reliabilities = label_model.estimate_reliabilities(patterns[:, 1:6], counts)
    assert reliabilities == pytest.approx(true_reliabilities, abs=0.03)
    soft_labels = label_model.posterior(patterns[:, 1:6], reliabilities)
    weights = label_model.fit_soft_labels(patterns, soft_labels, counts, np.zeros(7))
    accuracy = np.mean(np.sign(features[30_000:] @ weights) == y_true[30_000:])
    majority_accuracy = np.mean(
        (votes[30_000:].sum(axis=1) > 0) == (y_true[30_000:] > 0)
    )
    assert accuracy > max(0.9, majority_accuracy + 0.05)


def test_handles_empty_input(spark):
    assert personal_data.find_personal_data(documents(spark, [])).isEmpty()
