"""Synthetic text and edge-case documents for the corpus tests."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row id l r size kept count group root item signature fingerprint content_key copies rate "
    "stratum draw n_words ids spans candidates matches block counted payload_bytes state a.b"
).split()

_SYLLABLES = "ka lo mi ne ru sa ti vo ze an el or us ib da fe go hu ja ko".split()


def generate_text(n_words: int, seed: int) -> str:
    """Generate sentences of synthetic words, with about 30% drawn from a few very common words."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(["the", "of", "and", "to", "in", "é"])
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))

    separators = rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1], k=n_words)
    return "".join(generate_word() + separator for separator in separators).strip()


def replace_random_words(text: str, n_edits: int, seed: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.getrandbits(40)}"
    return " ".join(words)


def extract_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "one",
    "  Two\tWORDS \n",
    "no break here\u0085 either 　 \x1c x  \n y",
    "naïve Ünïcödé 漢字かな 🙂🙂 é \x00 ﻿",
    "it's we're they'll I've 'r 'l ''re\n're",
    "a  b   c \n\n d\n\ne \t",
    "x<|endoftext|>y <|endoftext|> <|endof!<|endoftext|><|endoftext|>",
    "12345 3.14, (a) [b]; c?! #$%&*",
]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a multi-partition ``DOCUMENTS_SCHEMA`` DataFrame with extra, conflicting columns."""
    extra_cols = (lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    return (
        make_dataframe(spark, rows, DOCUMENTS_SCHEMA)
        .select("*", *extra_cols)
        .repartition(3)
    )


def components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}
