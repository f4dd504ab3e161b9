"""Utilities for processing Arrow batches of text and other ragged data in bounded memory.

A ragged array is a flat array of values plus offsets: row ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Keep slices small: NumPy temporaries use tens of times more memory than the input text.
SLICE_BYTES = 2 << 20


def sanitize_text(col_name: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD in a text column."""
    return coalesce(make_valid_utf8(col(col_name).cast("string")), lit("")).alias(
        col_name
    )


def document_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def positions_in_row(offsets: np.ndarray) -> np.ndarray:
    """Return each value's position within its row of a ragged array."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def count_per_row(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values of ``mask`` in each row."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def flag_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def to_ragged(
    column: pa.Array, dtype: np.typing.DTypeLike = np.uint8
) -> tuple[np.ndarray, ...]:
    """Convert a string or binary column to values and offsets. Nulls become empty rows."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to a binary column holding the bytes of each row."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def pack(values: np.ndarray) -> bytes:
    """Compress integers one byte plane at a time, so unused high bytes take almost no space."""
    planes = values.view(np.uint8).reshape(-1, values.itemsize).T
    stream = zstandard.ZstdCompressor(level=1).compressobj(values.nbytes)
    flush_mode = zstandard.COMPRESSOBJ_FLUSH_BLOCK
    blocks = [
        stream.compress(plane.tobytes()) + stream.flush(flush_mode) for plane in planes
    ]
    return b"".join(blocks) + stream.flush()


def unpack(packed: bytes, dtype: np.typing.DTypeLike) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8)
    itemsize = np.dtype(dtype).itemsize
    return np.stack(np.split(planes, itemsize), axis=1).view(dtype).ravel()


def slice_batches(
    batches: Iterable[pa.RecordBatch], col_name: str, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into even slices of about ``slice_bytes`` of ``col_name``."""
    for batch in batches:
        ends = np.cumsum(
            pc.binary_length(batch[col_name]).fill_null(0).to_numpy(), dtype=np.int64
        )
        if len(ends):
            split_offsets = np.linspace(0, ends[-1], ends[-1] // slice_bytes + 2)[1:-1]
            boundaries = sorted(
                {0, *np.searchsorted(ends, split_offsets).tolist(), len(ends)}
            )
            yield from (
                batch.slice(start, stop - start) for start, stop in pairwise(boundaries)
            )
        # Workers are reused, so release Arrow's unused pool memory for the next task.
        pa.default_memory_pool().release_unused()


def derive_columns(
    df: DataFrame,
    col_name: str,
    compute: Callable[[pa.Array], Sequence],
    fields_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Replace a string or binary column with the ``fields_ddl`` columns, computed per slice."""
    passthrough_fields = [field for field in df.schema if field.name != col_name]
    schema = StructType(passthrough_fields + StructType.fromDDL(fields_ddl).fields)
    names = [field.name for field in passthrough_fields]
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, col_name, slice_bytes):
            columns = [*(batch[name] for name in names), *compute(batch[col_name])]
            yield pa.record_batch(columns, schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_rows(
    df: DataFrame,
    transform: Callable[[Iterator[tuple]], Iterable[Sequence]],
    schema_ddl: str,
    batch_rows: int = 1024,
) -> DataFrame:
    """Stream each partition's rows through ``transform`` as tuples, preserving their order."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        input_rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        for output_rows in batched(transform(input_rows), batch_rows):
            yield pa.record_batch(
                list(map(list, zip(*output_rows))), schema=arrow_schema
            )

    return df.mapInArrow(process_partition, schema)
