"""Predefined corpus queries. Each takes a SparkSession and the directory of the input tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, sha2, size, transform

from tickloom.llm import (
    backoff,
    chat,
    decontamination,
    mixing,
    near_duplicates,
    personal_data,
    prefix_counts,
    quality,
    token_files,
    warc,
)
from tickloom.sources.scratch import scratch_folder
from tickloom.sources.tables import read_parquet

END_OF_DOCUMENT = 2
CONTEXT_TOKENS = 1024

# Assigned round-robin to the sources, sorted in code point order.
SOURCE_WEIGHTS = (5, 2, 1)


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return read_parquet(spark, f"{sf_dir}/{name}.parquet", f"table {name}")


def export_and_audit(docs: DataFrame) -> DataFrame:
    """Export documents as token files to shared scratch storage and return a per-document audit."""
    output_dir = scratch_folder(docs.sparkSession, "tokens")
    token_files.export_tokens(docs, output_dir, END_OF_DOCUMENT)
    return token_files.audit_token_files(docs.sparkSession, output_dir)


def huffman_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write token files, then decode each document's position, length and checksum from them."""
    return export_and_audit(read_table(spark, sf_dir, "documents"))


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 85% similarity and flag the one to keep per cluster."""
    return near_duplicates.find_duplicate_components(
        read_table(spark, sf_dir, "documents")
    )


def warc_revisits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write WARC archives with deduplicated payloads, then read back each page's record."""
    output_dir = scratch_folder(spark, "archives")
    pages = read_table(spark, sf_dir, "pages")
    warc.write_archives(
        pages.select("page_id", "url", col("html").alias("payload")), output_dir
    )
    records = warc.resolve_revisits(
        warc.read_archives(spark, output_dir, with_payloads=False)
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def formatted_chats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format each conversation turn as marked segments, with loss on the assistant's text."""
    return chat.format_turns(read_table(spark, sf_dir, "conversations"))


def adaptive_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's quality counts and flag outliers within its language and source."""
    return quality.assess_quality(read_table(spark, sf_dir, "documents"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return documents that contain a benchmark item, with the item and the amount of overlap."""
    docs, items = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_leaks(docs, items.select("item_id", "text"))


def entropy_balanced_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a data mix the size of the corpus."""
    return mixing.plan_mix(read_table(spark, sf_dir, "documents"), SOURCE_WEIGHTS)


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and how many code points fit in the context window."""
    prefix_tables = prefix_counts.build_prefix_tables(
        read_table(spark, sf_dir, "documents")
    )
    return prefix_tables.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
        prefix_counts.max_prefix_length(col("prefix_table"), CONTEXT_TOKENS).alias(
            "chars_that_fit"
        ),
    )


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all PII spans per document, plus counts and a digest for the base kinds."""

    def serialize(spans: Column) -> Column:
        fields = ("kind", "start", "end")
        entries = transform(
            spans, lambda span: concat_ws(":", *(span[key] for key in fields))
        )
        return array_join(entries, ",")

    def count_spans(kind: str) -> Column:
        return size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long")

    pii_df = personal_data.find_personal_data(read_table(spark, sf_dir, "documents"))
    return pii_df.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in personal_data.BASE_KINDS),
        sha2(serialize(F.filter("spans", lambda span: span["base"])), 256).alias(
            "base_sha256"
        ),
        serialize(col("spans")).alias("spans"),
    )


def backoff_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document with a trigram backoff model built from all other documents."""
    return backoff.score_documents(read_table(spark, sf_dir, "documents"))
