"""Read and write WARC archives, deduplicating payloads with revisit records.

Only headers are grouped by payload digest. Payloads are streamed from the scan to the archives
without a shuffle, unless there are too many duplicate digests to broadcast.
"""

import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    make_valid_utf8,
    octet_length,
    sha2,
    struct,
    unix_seconds,
)

from tickloom.llm import warc_format
from tickloom.llm.batches import map_rows
from tickloom.llm.files import resolve_new_output_path, open_file, publish_file
from tickloom.llm.joins import broadcast_if_small
from tickloom.sources.filesystem import require_path
from tickloom.sources.scratch import materialize

_PAGE_ID_FIELD = "WARC-Page-ID"
_RECORD_FIELDS = (
    "page_id long, url string, fetched_at string, record_id string, record_type string, "
    "refers_to_record string, declared_digest string, payload_digest string, payload_bytes long, "
    "payload binary"
)
_CAPTURE_COLUMNS = ("page_id", "url", "fetched_at", "record_type")
_PAYLOAD_COLUMNS = ("payload_digest", "payload_bytes", "payload")

# Errors raised by corrupt data. Others, such as a lost connection, are left to Spark's retries.
_CORRUPT_FILE_ERRORS = (ValueError, EOFError, gzip.BadGzipFile, zlib.error)


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _prepare_captures(pages: DataFrame, now: datetime) -> DataFrame:
    payload = coalesce(col("payload").cast("binary"), lit(b""))
    raw_fetched_at = col("fetched_at") if "fetched_at" in pages.columns else lit(None)
    fetched_at = coalesce(raw_fetched_at.try_cast("timestamp"), lit(now))
    return pages.select(
        sha2(payload, 256).alias("digest"),
        col("page_id").cast("long").alias("page_id"),
        make_valid_utf8(col("url").cast("string")).alias("url"),
        unix_seconds(fetched_at).alias("second"),
        payload.alias("payload"),
    )


def _find_original_captures(captures: DataFrame, min_bytes: int) -> DataFrame:
    """Return the header of the capture to keep as the response for each duplicate digest."""
    header = struct(col("page_id").isNull(), "page_id", "second", "url")
    by_digest = captures.where(octet_length("payload") >= min_bytes).groupBy("digest")
    digest_stats = by_digest.agg(
        F.min(header).alias("first"), count("*").alias("captures")
    )
    header_cols = [
        col("first")[name].alias(f"first_{name}")
        for name in ("page_id", "url", "second")
    ]
    return digest_stats.where(col("captures") > 1).select("digest", *header_cols)


def _format_warc_date(epoch_seconds: int) -> str:
    return f"{datetime.fromtimestamp(epoch_seconds, UTC):%Y-%m-%dT%H:%M:%SZ}"


def _build_record(row: tuple, content_type: str) -> tuple[dict[str, object], bytes]:
    digest, page_id, url, epoch_seconds, payload, *original = row
    is_revisit = original[-1] is not None and original != [page_id, url, epoch_seconds]
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(digest, page_id, url, epoch_seconds),
        "WARC-Date": _format_warc_date(epoch_seconds),
        "WARC-Target-URI": warc_format.escape_header_uri(url),
        _PAGE_ID_FIELD: page_id,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http;msgtype=response",
    }
    http_header = warc_format.build_http_header(len(payload), content_type)
    if not is_revisit:
        return fields, http_header + payload
    return (
        fields
        | {
            "WARC-Profile": warc_format.REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(digest, *original),
            "WARC-Refers-To-Target-URI": warc_format.escape_header_uri(original[1]),
            "WARC-Refers-To-Date": _format_warc_date(original[2]),
        },
        http_header,
    )


def write_archives(
    pages: DataFrame,
    path: str,
    min_bytes: int = 100,
    content_type: str = "text/html; charset=utf-8",
    compression_level: int = 4,
) -> DataFrame:
    """Write one record per row to a new directory of ``.warc.gz`` files and return its manifest.

    ``pages`` has ``page_id``, ``url``, ``payload`` and optionally ``fetched_at``, which defaults to
    the current time. Payloads of at least ``min_bytes`` are deduplicated: the row with the smallest
    ``page_id`` becomes the response and the rest revisits. Smaller payloads are always responses.

    Null payloads are treated as empty, and large ones are never truncated. A null URL becomes
    ``about:blank``. A null ``page_id`` sorts last and is omitted from the header. Ties are broken
    by earliest fetch time, then smallest URL. Exact duplicate rows produce duplicate records. Extra
    columns are ignored regardless of name. Empty input produces a directory with no archives.
    """
    spark, now = pages.sparkSession, datetime.now(UTC)
    output_dir = resolve_new_output_path(spark, path)
    captures = _prepare_captures(pages, now)
    originals = broadcast_if_small(
        materialize(_find_original_captures(captures, min_bytes), "originals")
    )

    def write_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        first_row = next(rows, None)
        if first_row is None:
            return
        name = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
        counts = {"response": 0, "revisit": 0}
        warcinfo = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": _record_id(output_dir, name),
            "WARC-Date": _format_warc_date(int(now.timestamp())),
            "WARC-Filename": name,
            "Content-Type": "application/warc-fields",
        }
        with publish_file(f"{output_dir}/{name}") as stream:
            stream.write(
                warc_format.encode_record(warcinfo, b"software: tickloom\r\n", 1)
            )
            for row in chain([first_row], rows):
                fields, block = _build_record(row, content_type)
                stream.write(
                    warc_format.encode_record(fields, block, compression_level)
                )
                counts[fields["WARC-Type"]] += 1
        yield name, *counts.values()

    joined = captures.join(originals, "digest", "left")
    manifest = map_rows(
        joined, write_partition, "file string, responses long, revisits long"
    )
    manifest.write.parquet(f"{output_dir}/_manifest")
    return spark.read.parquet(f"{output_dir}/_manifest")


def _open_decompressed(stream: pa.NativeFile, path: str) -> BinaryIO:
    return (
        gzip.GzipFile(fileobj=stream)
        if path.endswith(".gz")
        else io.BufferedReader(stream)
    )


def _read_file(path: str, with_payloads: bool) -> Iterator[tuple]:
    with open_file(path) as stream:
        for fields, block in warc_format.read_records(_open_decompressed(stream, path)):
            record_type, page_id = fields.get("warc-type"), fields.get(
                _PAGE_ID_FIELD.lower()
            )
            field_names = ("warc-target-uri", "warc-date", "warc-record-id")
            header = (
                int(page_id) if page_id else None,
                *map(fields.get, field_names),
                record_type,
            )
            declared_digest = warc_format.declared_digest(fields)
            if record_type == "revisit":
                yield *header, fields.get(
                    "warc-refers-to"
                ), declared_digest, None, None, None
            elif record_type == "response":
                payload = warc_format.extract_payload(fields, block)
                digest_and_size = hashlib.sha256(payload).hexdigest(), len(payload)
                yield *header, None, declared_digest, *digest_and_size, (
                    payload if with_payloads else None
                )


def read_archives(
    spark: SparkSession,
    path: str,
    with_payloads: bool = True,
    report_damage: bool = False,
) -> DataFrame:
    """Read response and revisit records from all ``.warc`` and ``.warc.gz`` files under ``path``.

    Each task streams one file at a time. A response's size and SHA-256 are computed from its
    payload; both are null for a revisit until it is resolved. A corrupt file raises an error unless
    ``report_damage`` is set, in which case it yields the records before the corruption, followed by
    a row with ``record_type`` "damaged" and the file path in ``url``.
    """
    require_path(spark, path, "folder of web archives")

    def read_partition(paths: Iterator[tuple]) -> Iterator[tuple]:
        for (file_path,) in paths:
            try:
                yield from _read_file(file_path, with_payloads)
            except _CORRUPT_FILE_ERRORS as error:
                if not report_damage:
                    raise ValueError(f"{file_path} is damaged: {error}") from error
                yield None, file_path, None, None, "damaged", None, None, None, None, None

    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files = reader.load(path, pathGlobFilter="*.{warc,warc.gz}").select("path")
    return map_rows(
        files, read_partition, _RECORD_FIELDS, batch_rows=64 if with_payloads else 4096
    )


def _join_originals(
    revisits: DataFrame, responses: DataFrame, join_key: str
) -> DataFrame:
    """Left-join each revisit on ``join_key`` to the response with the smallest ``page_id``."""
    revisit_keys = broadcast_if_small(
        materialize(revisits.select(join_key).distinct(), "revisited-keys")
    )
    candidate = struct(
        isnull("page_id"), col("page_id").alias("refers_to"), *_PAYLOAD_COLUMNS
    )
    originals = (
        responses.join(revisit_keys, join_key, "left_semi")
        .groupBy(join_key)
        .agg(F.min(candidate).alias("o"))
    )
    originals = originals.select(
        join_key, *(f"o.{name}" for name in ("refers_to", *_PAYLOAD_COLUMNS))
    )
    return revisits.join(
        broadcast_if_small(materialize(originals, "revisited")), join_key, "left"
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Populate each revisit's payload, size and digest from the page it ``refers_to``.

    The original is the response with the smallest ``page_id`` that declares the same payload digest
    (in any algorithm), falling back to the response whose record id the revisit references. If
    neither is found, these columns stay null. The output has one row per input record, so empty
    input gives empty output. Pass the result to ``write_archives`` to merge crawls into a single
    deduplicated archive with new headers.
    """
    records = materialize(records, "warc-records")
    is_revisit = col("record_type").eqNullSafe("revisit")
    responses = records.where(col("record_type") == "response")
    referenced_id = col("refers_to_record").alias("record_id")
    revisits = records.where(is_revisit).select(
        *_CAPTURE_COLUMNS, "declared_digest", referenced_id
    )
    resolved = _join_originals(revisits, responses, "declared_digest")
    unmatched = resolved.where(isnull("payload_digest")).select(*revisits.columns)
    if not unmatched.isEmpty():
        resolved_by_id = _join_originals(unmatched, responses, "record_id")
        resolved = resolved.where(isnotnull("payload_digest")).unionByName(
            resolved_by_id
        )
    non_revisits = records.where(~is_revisit).select(
        *_CAPTURE_COLUMNS, *_PAYLOAD_COLUMNS
    )
    resolved = resolved.select(*_CAPTURE_COLUMNS, "refers_to", *_PAYLOAD_COLUMNS)
    return resolved.unionByName(non_revisits, allowMissingColumns=True)
