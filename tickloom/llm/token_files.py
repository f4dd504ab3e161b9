"""Read and write token ids as Huffman-coded binary files, sorted by ascending ``doc_id``.

An output directory contains range-partitioned ``part-NNNNNN.tokens`` files and a Parquet
``_manifest`` table with the starting token offset of each file. The manifest is written last. All
integers are little-endian, and codewords are packed most significant bit first.

    file     header, segments
    header   "TKH2", u32 ids per block, u32 alphabet size, u8 code length per id
    segment  sizes, u32 CRC-32 of (file header + sizes + body), body
    sizes    u32 documents, u32 leading null doc_ids, u32 blocks, u64 ids, u64 encoded bytes
    body     i64 doc_id per document, u32 ids per document, u64 bit offset per block, encoded data

Blocks never span documents, so any part of any document can be decoded independently.
"""

import struct
import zlib
from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.llm.batches import (
    document_id,
    lengths_to_offsets,
    row_indices,
    slice_batches,
    to_binary,
    to_ragged,
)
from tickloom.llm.files import resolve_new_output_path, open_seekable, publish_file
from tickloom.llm.huffman import HuffmanCode, block_layout, compute_code_lengths
from tickloom.llm.tokenizing import tokenize
from tickloom.sources.filesystem import qualify_path
from tickloom.sources.scratch import materialize
from tickloom.sources.tables import read_parquet

_MAGIC = b"TKH2"
_FILE_HEADER, _SEGMENT_SIZES = "<4sII", "<IIIQQ"
_MAX_POSITION = 2**63 - 1
_ENCODE_SLICE_BYTES = 1 << 20
_SEGMENT_BYTES = 4 << 20
_FAST_ZSTD_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}


def count_ids(tokens: DataFrame, dtype: np.dtype) -> np.ndarray:
    """Count occurrences of each token id. The collected result is bounded by vocabulary size."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for batch in slice_batches(batches, "ids"):
            batch_counts = np.bincount(
                to_ragged(batch["ids"], dtype)[0], minlength=len(counts)
            )
            counts = batch_counts + np.pad(counts, (0, len(batch_counts) - len(counts)))
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = tokens.select("ids").mapInArrow(
        count_partition, "id long, count long"
    )
    totals = dict(partial_counts.groupBy("id").agg(F.sum("count")).collect())
    counts = np.zeros(max(totals, default=0) + 1, np.int64)
    counts[list(totals)] = list(totals.values())
    return counts


def _encode(
    tokens: DataFrame,
    dtype: np.dtype,
    codec: HuffmanCode,
    block_ids: int,
    bounds: list[float],
) -> DataFrame:
    """Encode documents map-side so that only compressed data is shuffled."""

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        range_bounds = np.array(bounds, float)
        for batch in slice_batches(batches, "ids", _ENCODE_SLICE_BYTES):
            ids, offsets = to_ragged(batch["ids"], dtype)
            data, byte_offsets, bit_offsets = codec.encode(ids, offsets)
            block_starts, block_offsets = block_layout(offsets, block_ids)
            checkpoints = (
                bit_offsets[block_starts] - 8 * byte_offsets[row_indices(block_offsets)]
            )
            doc_ids = batch["doc_id"].cast(pa.float64(), safe=False).fill_null(-np.inf)
            yield pa.record_batch(
                {
                    "part": np.searchsorted(range_bounds, doc_ids.to_numpy()).astype(
                        np.int32
                    ),
                    "doc_id": batch["doc_id"],
                    "n_tokens": np.diff(offsets),
                    "checkpoints": to_binary(checkpoints, block_offsets),
                    "code": to_binary(data, byte_offsets),
                }
            )

    schema = "part int, doc_id long, n_tokens long, checkpoints binary, code binary"
    return tokens.mapInArrow(encode_partition, schema)


def _checksum(header: bytes, sizes: bytes, body: bytes) -> bytes:
    return zlib.crc32(body, zlib.crc32(header + sizes)).to_bytes(4, "little")


def _encode_segment(batch: pa.RecordBatch, header: bytes) -> bytes:
    data, byte_offsets = to_ragged(batch["code"])
    checkpoints, block_offsets = to_ragged(batch["checkpoints"], np.int64)
    lengths = batch["n_tokens"].to_numpy()
    arrays = (
        batch["doc_id"].fill_null(0).to_numpy().astype("<i8"),
        lengths.astype("<u4"),
        (checkpoints + 8 * byte_offsets[row_indices(block_offsets)]).astype("<u8"),
        data,
    )
    counts = (
        len(batch),
        batch["doc_id"].null_count,
        len(checkpoints),
        lengths.sum(),
        len(data),
    )
    sizes = struct.pack(_SEGMENT_SIZES, *counts)
    body = b"".join(map(np.ndarray.tobytes, arrays))
    return sizes + _checksum(header, sizes, body) + body


def _write_parts(encoded: DataFrame, output_dir: str, header: bytes) -> DataFrame:
    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments = slice_batches(batches, "code", _SEGMENT_BYTES)
        first_batch = next(segments, None)
        if first_batch is None:
            return
        name = f"part-{first_batch['part'][0].as_py():06d}.tokens"
        n_docs = 0
        n_tokens = 0
        with publish_file(f"{output_dir}/{name}") as stream:
            stream.write(header)
            for batch in chain([first_batch], segments):
                stream.write(_encode_segment(batch, header))
                n_docs += len(batch)
                n_tokens += int(batch["n_tokens"].to_numpy().sum())
            n_bytes = stream.tell()
        entry = {
            "file": [name],
            "n_docs": [n_docs],
            "n_tokens": [n_tokens],
            "n_bytes": [n_bytes],
        }
        yield pa.record_batch({"part": first_batch["part"][:1], **entry})

    schema = "part int, file string, n_docs long, n_tokens long, n_bytes long"
    return encoded.mapInArrow(write_partition, schema)


def write_token_files(
    tokens: DataFrame,
    dtype: np.dtype,
    path: str,
    max_bits: int = 18,
    block_ids: int = 512,
    ids_per_file: int = 1 << 27,
) -> DataFrame:
    """Write ``doc_id`` and binary ``ids`` to a new directory and return its manifest.

    All files share one Huffman code built from global token counts. ``tokens`` is scanned more than
    once. Every row is written: null ``doc_id`` values sort first, and rows with the same ``doc_id``
    are adjacent, shortest first. Null ``ids`` are treated as empty. Extra columns are ignored
    regardless of name. Empty input produces an empty manifest and no token files.
    """
    spark = tokens.sparkSession
    output_dir = resolve_new_output_path(spark, path)
    tokens = tokens.select(document_id(), "ids")
    counts = count_ids(tokens, dtype)
    codec = HuffmanCode(compute_code_lengths(counts, max_bits))
    n_files = max(
        spark.sparkContext.defaultParallelism, -(-int(counts.sum()) // ids_per_file)
    )
    probabilities = [i / n_files for i in range(1, n_files)]
    bounds = tokens.approxQuantile("doc_id", probabilities, 0.1 / n_files)
    sorted_df = (
        _encode(tokens, dtype, codec, block_ids, bounds)
        .repartitionById(n_files, "part")
        .sortWithinPartitions("doc_id", "n_tokens", "code")
    )
    header = (
        struct.pack(_FILE_HEADER, _MAGIC, block_ids, len(counts))
        + codec.lengths.tobytes()
    )
    files = materialize(_write_parts(sorted_df, output_dir, header), "token-files")
    window = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    manifest = files.withColumn(
        "start", coalesce(F.sum("n_tokens").over(window), lit(0))
    )
    manifest.write.parquet(f"{output_dir}/_manifest")
    return spark.read.parquet(f"{output_dir}/_manifest")


def export_tokens(
    docs: DataFrame,
    path: str,
    end_id: int,
    tokenizer_path: str | None = None,
    **write_options: int,
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and write the result with ``write_token_files``.

    A null or empty text produces only ``end_id``.
    """
    tokens, dtype = tokenize(docs, tokenizer_path, end_id)
    materialized = materialize(tokens, "token-ids", **_FAST_ZSTD_OPTIONS)
    return write_token_files(materialized, dtype, path, **write_options)


class TokenFile:
    """Reader for an open token file. ``held`` is its range of token positions in the dataset."""

    def __init__(self, stream: pa.NativeFile, name: str, held: range):
        self._stream = stream
        self._name = name
        self._held = held
        header = stream.read(struct.calcsize(_FILE_HEADER))
        if not header.startswith(_MAGIC) or len(header) < struct.calcsize(_FILE_HEADER):
            raise ValueError(f"{name} is not a token file of this version")
        _, self._block_ids, alphabet_size = struct.unpack(_FILE_HEADER, header)
        self._head = header + stream.read(min(alphabet_size, stream.size()))
        self._code = HuffmanCode(
            np.frombuffer(self._head, np.uint8, offset=len(header))
        )

    def _segments(self, start: int, stop: int) -> Iterator[tuple]:
        """Yield ``(doc_ids, offsets, checkpoints, data)`` for each segment touching the range."""
        stream = self._stream
        position = self._held.start
        sizes_len = struct.calcsize(_SEGMENT_SIZES)
        stream.seek(len(self._head))
        while len(sizes := stream.read(sizes_len)) == sizes_len:
            n_docs, n_null_doc_ids, n_blocks, n_ids, n_bytes = struct.unpack(
                _SEGMENT_SIZES, sizes
            )
            *splits, body_bytes = accumulate(
                [8 * n_docs, 4 * n_docs, 8 * n_blocks, n_bytes]
            )
            checksum = stream.read(4)
            if body_bytes > stream.size() - stream.tell():
                raise ValueError(f"{self._name} is damaged: a segment is cut off")
            if position < stop and position + n_ids >= start:
                body = stream.read(body_bytes)
                if checksum != _checksum(self._head, sizes, body):
                    raise ValueError(
                        f"{self._name} is damaged: a segment fails its checksum"
                    )
                raw_doc_ids, lengths, checkpoints, data = np.split(
                    np.frombuffer(body, np.uint8), splits
                )
                doc_ids = pa.array(
                    raw_doc_ids.view("<i8"), mask=np.arange(n_docs) < n_null_doc_ids
                )
                offsets = position + lengths_to_offsets(lengths.view("<u4"))
                yield doc_ids, offsets, checkpoints.view("<u8"), data
            else:
                stream.seek(stream.tell() + body_bytes)
            position += n_ids
        if position != self._held.stop:
            raise ValueError(
                f"{self._name} does not hold the ids that the manifest lists"
            )

    def read(
        self, start: int, stop: int
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield the doc ids, token ids and document boundaries in ``[start, stop)``, per segment.

        Only blocks that overlap the range are decoded, each starting from its checkpoint.
        """
        for doc_ids, offsets, checkpoints, data in self._segments(start, stop):
            in_range = (offsets[:-1] < stop) & (
                (offsets[:-1] >= start) | (offsets[1:] > start)
            )
            if not in_range.any():
                continue
            bounds = np.append(offsets[:-1][in_range], offsets[1:][in_range][-1])
            bounds = bounds.clip(start, stop)
            block_starts = block_layout(offsets, self._block_ids)[0]
            block_sizes = np.diff(block_starts, append=offsets[-1])
            block_mask = (block_starts < stop) & (block_starts + block_sizes > start)
            ids = self._code.decode(
                data, checkpoints[block_mask], block_sizes[block_mask]
            )
            lo, hi = bounds[[0, -1]] - block_starts[block_mask].min(initial=bounds[0])
            yield doc_ids.filter(in_range), ids[lo:hi], bounds


def _scan(
    spark: SparkSession,
    path: str,
    build_column: Callable[[np.ndarray, np.ndarray], Sequence],
    column_ddl: str,
    start: int = 0,
    stop: int = _MAX_POSITION,
) -> DataFrame:
    input_dir = qualify_path(spark, path)
    manifest = read_parquet(spark, f"{input_dir}/_manifest", "manifest of token files")
    files = manifest.where(
        (col("start") < stop) & (col("start") + col("n_tokens") >= start)
    )
    schema = StructType.fromDDL(f"doc_id long, start long, n_tokens long, {column_ddl}")
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            name = entry["file"]
            token_range = range(entry["start"], entry["start"] + entry["n_tokens"])
            with open_seekable(f"{input_dir}/{name}") as stream:
                for doc_ids, ids, bounds in TokenFile(stream, name, token_range).read(
                    start, stop
                ):
                    output_column = build_column(ids, bounds - bounds[0])
                    columns = [doc_ids, bounds[:-1], np.diff(bounds), output_column]
                    yield pa.record_batch(columns, schema=arrow_schema)

    n_partitions = files.agg(F.max("part") - F.min("part") + 1).first()[0] or 1
    return files.repartitionById(n_partitions, "part").mapInArrow(
        read_partition, schema
    )


def read_token_files(
    spark: SparkSession, path: str, start: int = 0, stop: int = _MAX_POSITION
) -> DataFrame:
    """Read ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids`` per document.

    Pass ``start`` or ``stop`` (exclusive) to read only a range of token positions, e.g. to resume
    training. Documents at the boundaries are truncated, and files, segments and blocks outside the
    range are skipped. Corruption in the data that is read raises an error.
    """
    if not 0 <= start < stop:
        raise ValueError("start must lie before stop, and must not be negative")

    def to_list_array(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids.astype(np.int32))

    return _scan(spark, path, to_list_array, "ids array<int>", start, stop)


def audit_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Like ``read_token_files``, but return the CRC-32 of the ids (as little-endian uint32)."""

    def compute_checksums(ids: np.ndarray, offsets: np.ndarray) -> list[int]:
        ids = ids.astype("<u4", copy=False)
        return [
            zlib.crc32(ids[start:stop]) for start, stop in pairwise(offsets.tolist())
        ]

    return _scan(spark, path, compute_checksums, "ids_crc32 long")
