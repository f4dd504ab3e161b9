"""From raw documents to token files: filter, deduplicate, decontaminate, mix and encode.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT

Each stage is materialized as Parquet and read back by the next, so losing an executor recomputes
only part of one stage. All stages process full texts and return empty output for empty input. All
but the last pass extra columns through, regardless of their names.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tickloom.llm import decontamination, mixing, near_duplicates, quality, token_files
from tickloom.llm.queries import (
    END_OF_DOCUMENT,
    SOURCE_WEIGHTS,
    export_and_audit,
    read_table,
)
from tickloom.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or outliers for their language and source.

    Null and empty texts are dropped. A null language or source forms its own group, values equal to
    a threshold pass, and duplicate rows are either all kept or all dropped.
    """
    return quality.drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (five-word shingles, Jaccard >= 0.8).

    Rows are also deduplicated by ``doc_id``. Rows with a null ``doc_id`` or no words are all kept.
    """
    return near_duplicates.drop_near_duplicates(docs, near_duplicates.JACCARD_80_RULE)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table.

    Each row is checked on its own text, regardless of ``doc_id``. Null and empty texts are kept.
    """
    items = read_table(spark, sf_dir, "benchmark").select("item_id", "text")
    return decontamination.drop_contaminated(docs, items)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the source weights. Copies keep their id.

    Null and empty texts are dropped. A null source is treated as a separate source, and duplicate
    rows get the same number of copies.
    """
    return mixing.mix_sources(docs, SOURCE_WEIGHTS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write every row as token ids, and return its offset, length and checksum in the token files.

    A null or empty text is encoded as just the end-of-document token. Rows with a null ``doc_id``
    come first, and rows with the same ``doc_id`` are contiguous.
    """
    return export_and_audit(docs)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("token_files", encode),
]


def _apply_stages(spark: SparkSession, sf_dir: str, stages: list) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the final stage's output."""
    return _apply_stages(spark, sf_dir, STAGES)


def build_corpus(spark: SparkSession, sf_dir: str, output_dir: str) -> DataFrame:
    """Like ``run``, but write the token files to a new ``output_dir`` and return the manifest."""
    return token_files.export_tokens(
        _apply_stages(spark, sf_dir, STAGES[:-1]), output_dir, END_OF_DOCUMENT
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the token files")
    options = parser.parse_args()
    build_corpus(
        SparkSession.builder.getOrCreate(), options.tables, options.output
    ).show()
