"""Tests for Huffman codes (compared with exhaustive search) and token file round trips."""

import os
import zlib
from itertools import accumulate, combinations, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import make_dataframe, to_tuples
from tickloom.llm import token_files
from tickloom.llm.batches import lengths_to_offsets, row_indices
from tickloom.llm.huffman import HuffmanCode, block_layout, compute_code_lengths
from tickloom.llm.tokenizing import tokenize


@settings(max_examples=60, deadline=None, database=None)
@given(st.lists(st.integers(1, 10_000), min_size=2, max_size=6), st.integers(3, 4))
def test_length_limited_code_is_optimal(counts, max_bits):
    counts = np.array(counts)
    candidates = np.array(list(product(range(1, max_bits + 1), repeat=len(counts))))
    min_cost = (candidates[(0.5**candidates).sum(axis=1) <= 1] @ counts).min()
    lengths = compute_code_lengths(counts, max_bits)
    assert (
        lengths @ counts == min_cost
        and lengths.max() <= max_bits
        and (0.5**lengths).sum() == 1
    )


def test_huffman_code_is_canonical():
    code = HuffmanCode(compute_code_lengths(np.array([1, 0, 8, 1, 2]), 8))
    assert code.lengths.tolist() == [3, 0, 1, 3, 2]
    data, _, bit_offsets = code.encode(np.array([2, 4, 0, 3]), np.array([0, 4]))
    assert (
        "".join(f"{byte:08b}" for byte in data) == "0" + "10" + "110" + "111" + "0" * 7
    )
    assert bit_offsets.tolist() == [0, 1, 3, 6]
    with pytest.raises(ValueError, match="no code"):
        code.encode(np.array([1]), np.array([0, 1]))
    with pytest.raises(ValueError, match="5 ids"):
        compute_code_lengths(np.ones(5, np.int64), 2)


@pytest.mark.parametrize("max_bits", [7, 24])
def test_blocks_decode_independently_from_checkpoints(max_bits):
    counts = (1.5 ** np.arange(70)).astype(np.int64)
    code = HuffmanCode(compute_code_lengths(counts, max_bits))
    offsets = lengths_to_offsets([0, 100, 1, 0, 32, 33, 0])
    ids = np.random.default_rng(0).integers(0, 70, offsets[-1])
    data, _, bit_offsets = code.encode(ids, offsets)
    starts = block_layout(offsets, 16)[0]
    sizes = np.diff(starts, append=len(ids))
    assert code.lengths.max() == max_bits
    assert code.decode(data, bit_offsets[starts], sizes).tolist() == ids.tolist()
    for start, size in zip(starts, sizes):
        decoded_block = code.decode(data, bit_offsets[[start]], np.array([size]))
        assert decoded_block.tolist() == ids[start : start + size].tolist()


def test_round_trip_preserves_token_ids_in_document_order(spark, tokenizer, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(150_000, 0),
        "x" * 30_000,
        *(generate_text(40, n) for n in range(30)),
    ]
    rows = [((n * 37) % 101 - 20, text) for n, text in enumerate(texts)]
    rows += [
        (None, "no id"),
        (2**62 + 1, "b"),
        (2**62, "a"),
        (500, "t w o"),
        *[(500, "tie")] * 2,
    ]
    output_dir = str(tmp_path / "token files 100%")
    manifest = token_files.export_tokens(documents(spark, rows), output_dir, end_id=2)

    expected = [
        (doc_id, tokenizer.encode(text or "").ids + [2]) for doc_id, text in rows
    ]
    expected.sort(key=lambda row: (row[0] is not None, row[0], len(row[1])))
    starts = [0, *accumulate(len(ids) for _, ids in expected)]
    expected = [
        (doc_id, start, len(ids), ids) for (doc_id, ids), start in zip(expected, starts)
    ]
    actual = to_tuples(token_files.read_token_files(spark, output_dir))
    assert sorted(actual, key=lambda row: row[1]) == expected
    checksums = {(*row[:3], zlib.crc32(np.array(row[3], "<u4"))) for row in expected}
    assert set(to_tuples(token_files.audit_token_files(spark, output_dir))) == checksums
    assert manifest.count() == len(list(tmp_path.glob("*/*.tokens"))) > 1
    with pytest.raises(FileExistsError):
        token_files.export_tokens(documents(spark, rows[:1]), output_dir, end_id=2)


def test_stores_32_bit_ids_and_detects_truncated_file(spark, tmp_path):
    dtype = np.dtype("<u4")
    output_dir = tmp_path / "tokens"
    rows = [(1, np.array([70_000] * 5, dtype).tobytes()), (2, None)]
    token_files.write_token_files(
        make_dataframe(spark, rows, "doc_id long, ids binary"), dtype, str(output_dir)
    )
    tokens_df = token_files.read_token_files(spark, str(output_dir))
    assert sorted(to_tuples(tokens_df)) == [(1, 0, 5, [70_000] * 5), (2, 5, 0, [])]
    first_file = min(output_dir.glob("*.tokens"))
    first_file.write_bytes(first_file.read_bytes()[: 12 + 70_001])
    with pytest.raises(PythonException, match="manifest"):
        tokens_df.collect()


@pytest.fixture(scope="module")
def numbered(spark, tmp_path_factory):
    """Write token files with four IDs per block, where each ID equals its position.

    Return the directory, the last manifest entry and the document ID of each token.
    """
    output_dir = tmp_path_factory.mktemp("numbered") / "tokens"
    dtype = np.dtype("<u2")
    offsets = lengths_to_offsets([1 + 5 * n % 11 for n in range(60)])
    ids_per_doc = np.split(np.arange(offsets[-1], dtype=dtype), offsets[1:-1])
    tokens_df = make_dataframe(
        spark,
        enumerate(map(np.ndarray.tobytes, ids_per_doc)),
        "doc_id long, ids binary",
    )
    manifest = token_files.write_token_files(
        tokens_df, dtype, str(output_dir), block_ids=4, ids_per_file=50
    )
    return (
        output_dir,
        manifest.orderBy("part").tail(1)[0],
        row_indices(offsets).tolist(),
    )


@pytest.mark.parametrize(
    ("start", "stop"), [(0, 1), (3, 205), (130, 10**12), (10**6, 10**7)]
)
def test_reads_token_range_across_files(spark, numbered, start, stop):
    token_dir, _, doc_ids = numbered
    rows = sorted(
        to_tuples(token_files.read_token_files(spark, str(token_dir), start, stop))
    )
    assert all(
        (offset, n_tokens) == (ids[0], len(ids)) for _, offset, n_tokens, ids in rows
    )
    assert [(pos, row[0]) for row in rows for pos in row[3]] == list(
        enumerate(doc_ids)
    )[start:stop]


def _read_id_range(data: bytes, file_range: range, start: int, stop: int) -> list[int]:
    file = token_files.TokenFile(pa.BufferReader(data), "file", file_range)
    return [
        token_id for _, ids, _ in file.read(start, stop) for token_id in ids.tolist()
    ]


def test_reads_every_range_of_multi_segment_file(numbered):
    token_dir, entry, doc_ids = numbered
    data = (token_dir / entry.file).read_bytes()
    ids = list(range(entry.start, len(doc_ids))) * 2
    multi_segment_data = data + data[12 + len(doc_ids) :]
    for start, stop in combinations(range(len(ids) + 1), 2):
        assert (
            _read_id_range(multi_segment_data, range(len(ids)), start, stop)
            == ids[start:stop]
        )


def test_detects_bit_flip_or_truncation_at_any_offset(numbered):
    token_dir, entry, _ = numbered
    data = (token_dir / entry.file).read_bytes()
    for pos in range(len(data)):
        for corrupted in (
            data[:pos],
            data[:pos] + bytes([data[pos] ^ 1]) + data[pos + 1 :],
        ):
            with pytest.raises(ValueError, match="^file "):
                _read_id_range(corrupted, range(entry.n_tokens), 0, entry.n_tokens)


def test_empty_input_writes_no_token_files(spark, tmp_path):
    output_dir = str(tmp_path / "tokens")
    assert token_files.export_tokens(
        documents(spark, []), output_dir, end_id=2
    ).isEmpty()
    assert token_files.audit_token_files(spark, output_dir).isEmpty()


def test_non_byte_level_tokenizer_encodes_full_texts(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokens_df, dtype = tokenize(documents(spark, enumerate(EDGE_CASE_TEXTS)), path)
    word_tokenizer = Tokenizer.from_file(path)
    expected = [
        word_tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in EDGE_CASE_TEXTS
    ]
    assert [
        np.frombuffer(ids, dtype).tolist() for _, ids in sorted(to_tuples(tokens_df))
    ] == expected
