"""Read text files in bounded-size chunks, using the same parsing rules regardless of file size.

A chunk contains complete lines, or complete CSV records prefixed with the file's header. A record
boundary depends on all preceding quotes, so each byte range is first probed for its final quote
state when starting outside and inside quotes. Chaining the results gives the exact split offsets.

A byte order mark is stripped and invalid UTF-8 is replaced with U+FFFD. A file that cannot be
opened, or that starts with UTF-16 or binary data, yields one chunk with null content. Compressed
files are not splittable, so each is streamed by a single task.
"""

import codecs
import io
import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, explode, lit, sequence

from tickloom.numpy_tasks import register_pickle_by_value
from tickloom.sources.folders import Folder, resolve_arrow_path
from tickloom.sources.scratch import materialize
from tickloom.sources.tables import SCAN_TASK_BYTES

CHUNK_BYTES_CONFIG_KEY = "spark.tickloom.pieceBytes"
_DEFAULT_CHUNK_BYTES = 8 << 20
_OPEN_COST_BYTES = 64 << 10

_COMPRESSED_EXTENSIONS = (".gz", ".bz2", ".zst", ".lz4")
_BINARY_CONTENT_PATTERN = re.compile(rb"\xff\xfe|\xfe\xff|[^\n\0]{0,255}\0")

# A quote starts a quoted field only as its first character. Inside one, quotes are escaped as "".
_QUOTED_TAIL_PATTERN = rb'(?:[^"]++|"")*+"'
_QUOTE_TOKEN_PATTERN = rb'(?<=[^,\n])"|"' + _QUOTED_TAIL_PATTERN
_CLOSING_QUOTE_PATTERN = re.compile(_QUOTED_TAIL_PATTERN)
_BALANCED_QUOTES_PATTERN = re.compile(rb'(?:[^"]++|%s)*+' % _QUOTE_TOKEN_PATTERN)
_RECORD_TAIL_PATTERN = re.compile(rb'(?:[^"\n]++|%s)*+\n' % _QUOTE_TOKEN_PATTERN)

_SPANS_SCHEMA = "path string, start long, stop long"
_PROBES_SCHEMA = (
    f"{_SPANS_SCHEMA}, opens boolean, closes boolean, reopens boolean, next_record long"
)
_CHUNKS_SCHEMA = "path string, position long, content string"


def _open_file(path: str) -> io.BufferedReader:
    fs, arrow_path = resolve_arrow_path(path)
    opener = (
        fs.open_input_stream
        if path.endswith(_COMPRESSED_EXTENSIONS)
        else fs.open_input_file
    )
    return io.BufferedReader(opener(arrow_path), _OPEN_COST_BYTES)


def _read_lines(stream: io.BufferedReader, size: int) -> bytes:
    """Read the complete lines that start within the next ``size`` bytes."""
    data = stream.read(max(size, 0))
    return data if data[-1:] in b"\n" else data + stream.readline()


def _read_lines_in_range(
    stream: io.BufferedReader, start: int, stop: int
) -> tuple[int, bytes]:
    """Return the offset of the first line in a byte range and all lines that start within it."""
    stream.seek(max(start - 1, 0))
    if start:
        start += len(stream.readline(stop - start + 1)) - 1
    elif stream.peek(3).startswith(codecs.BOM_UTF8):
        start, stop = len(stream.read(3)), max(stop, 4)
    return start, _read_lines(stream, stop - start)


def _ends_in_quotes(lines: bytes, start: int = 0) -> bool:
    return _BALANCED_QUOTES_PATTERN.match(lines, start).end() < len(lines)


def _probe_record_boundaries(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for span in (span for batch in batches for span in batch.to_pylist()):
        try:
            with _open_file(f"{root}/{span['path']}") as stream:
                start, lines = _read_lines_in_range(stream, span["start"], span["stop"])
        except (FileNotFoundError, PermissionError):
            start, lines = 0, b""
        closing_quote = _CLOSING_QUOTE_PATTERN.match(lines)
        record_tail = closing_quote and _RECORD_TAIL_PATTERN.match(
            lines, closing_quote.end()
        )
        probe = {
            "path": span["path"],
            "start": start if span["start"] else 0,
            "stop": start + len(lines),
            "opens": _ends_in_quotes(lines),
            "closes": bool(closing_quote),
            "reopens": bool(closing_quote)
            and _ends_in_quotes(lines, closing_quote.end()),
            "next_record": start + record_tail.end() if record_tail else 0,
        }
        if lines or not span["start"]:
            yield pa.RecordBatch.from_pylist([probe])


def _resolve_record_spans(probes: pa.Table) -> pa.Table:
    """Return one file's record-aligned spans, treating an unterminated quote as literal text."""
    split_offsets = set()
    unclosed_offsets = set()
    in_quotes = False
    for probe in probes.sort_by("start").to_pylist():
        if not in_quotes:
            split_offsets.add(probe["start"])
            in_quotes = probe["opens"]
        elif probe["closes"]:
            split_offsets.add(probe["next_record"])
            unclosed_offsets = set()
            in_quotes = probe["reopens"]
        else:
            unclosed_offsets.add(probe["start"])
    starts = sorted(split_offsets | unclosed_offsets)
    stops = [*starts[1:], probe["stop"]]
    return pa.table(
        {"path": [probe["path"]] * len(starts), "start": starts, "stop": stops}
    )


def _merge_multiline_records(blocks: Iterable[bytes]) -> Iterator[bytes]:
    """Merge consecutive blocks of lines when a quoted field spans the boundary between them."""
    buffered, unclosed = [], []
    for block in blocks:
        closing_quote = _CLOSING_QUOTE_PATTERN.match(block) if buffered else None
        unclosed.append(block)
        if closing_quote or not buffered:
            buffered, unclosed = buffered + unclosed, []
            if not _ends_in_quotes(block, closing_quote.end() if closing_quote else 0):
                yield b"".join(buffered)
                buffered = []
    if buffered:
        yield from (b"".join(buffered), *unclosed)


def _read_header(stream: io.BufferedReader, is_csv: bool) -> tuple[bytes, int] | None:
    """Return the header (empty if absent) and the data offset, or None if the file is not text."""
    prefix = stream.peek(256)
    if _BINARY_CONTENT_PATTERN.match(prefix):
        return None
    offset = len(stream.read(3)) if prefix.startswith(codecs.BOM_UTF8) else 0
    for record in _merge_multiline_records(stream) if is_csv else ():
        offset += len(record)
        if record.decode(errors="replace").strip():
            return record, offset
    return b"", offset if is_csv else 0


def _read_span(
    path: str, start: int, stop: int, is_csv: bool, chunk_bytes: int
) -> Iterator[bytes | None]:
    """Yield a span's chunks. A file's first span yields at least one, even if only the header."""
    # Other errors may be transient, so let them fail the task and trigger a retry.
    permanent_errors = (
        OSError
        if path.endswith(_COMPRESSED_EXTENSIONS)
        else (FileNotFoundError, PermissionError)
    )
    try:
        stream = _open_file(path)
        header_info = _read_header(stream, is_csv)
    except permanent_errors:
        header_info = None
    if header_info is None:
        yield from [None] if start == 0 else []
        return
    header, offset = header_info
    with stream:
        if stop and path.endswith(_COMPRESSED_EXTENSIONS):
            blocks = iter(partial(_read_lines, stream, chunk_bytes), b"")
            bodies = _merge_multiline_records(blocks) if is_csv else blocks
        else:
            lines = (
                stop > offset
                and _read_lines_in_range(stream, max(start, offset), stop)[1]
            )
            bodies = iter([lines] if lines else [])
        first = [next(bodies, b"")] if start == 0 else []
        yield from (header + body for body in chain(first, bodies))


def _read_spans(
    root: str, spans: DataFrame, is_csv: bool, chunk_bytes: int
) -> DataFrame:
    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, start, stop in (
            row.values() for batch in batches for row in batch.to_pylist()
        ):
            chunks = _read_span(f"{root}/{path}", start, stop, is_csv, chunk_bytes)
            for position, chunk in enumerate(chunks, start):
                text = None if chunk is None else chunk.decode(errors="replace")
                content = pa.array([text], pa.string())
                yield pa.record_batch(
                    {"path": [path], "position": [position], "content": content}
                )

    return spans.mapInArrow(read_partition, _CHUNKS_SCHEMA)


def read_headers(folder: Folder) -> DataFrame:
    """Return one header-only chunk per CSV file."""
    num_partitions = folder.files.sparkSession.sparkContext.defaultParallelism
    spans = folder.files.select("path", lit(0).alias("start"), lit(0).alias("stop"))
    return _read_spans(folder.root, spans.repartition(num_partitions, "path"), True, 0)


def read_chunks(folder: Folder, is_csv: bool) -> DataFrame:
    """Return at least one chunk per file: ``path``, ``content`` and the sort key ``position``."""
    files = folder.files
    spark = folder.files.sparkSession
    size = col("size")
    chunk_bytes = int(spark.conf.get(CHUNK_BYTES_CONFIG_KEY, str(_DEFAULT_CHUNK_BYTES)))
    is_compressed = col("path").rlike(
        rf"(?:{'|'.join(map(re.escape, _COMPRESSED_EXTENSIONS))})\z"
    )
    needs_split = (size > chunk_bytes) & ~is_compressed
    scan_bytes, has_splits = files.agg(
        F.sum(size + _OPEN_COST_BYTES), bool_or(needs_split)
    ).first()
    num_partitions = max(
        spark.sparkContext.defaultParallelism, (scan_bytes or 0) // SCAN_TASK_BYTES
    )

    spans = files.where(~needs_split).select(
        "path", lit(0).alias("start"), size.alias("stop")
    )
    if has_splits:
        start = explode(sequence(lit(0), size - 1, lit(chunk_bytes))).alias("start")
        ranges = files.where(needs_split).select("path", start)
        ranges = ranges.withColumn("stop", col("start") + chunk_bytes)
        if is_csv:
            repartitioned = ranges.repartition(num_partitions, "path", "start")
            probes = repartitioned.mapInArrow(
                partial(_probe_record_boundaries, folder.root), _PROBES_SCHEMA
            ).groupBy("path")
            ranges = materialize(
                probes.applyInArrow(_resolve_record_spans, _SPANS_SCHEMA),
                "record-spans",
            )
        spans = spans.union(ranges)
    return _read_spans(
        folder.root,
        spans.repartition(num_partitions, "path", "start"),
        is_csv,
        chunk_bytes,
    )


register_pickle_by_value(__name__)
