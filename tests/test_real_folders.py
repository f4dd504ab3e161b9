"""Check that directories and packed tables read the same at any chunk size (synthetic files)."""

import gzip
import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    assert_same_rows,
    read_report,
    to_tuples,
    write_files,
    write_parquet,
)
from tickloom.operators import archive, run_reports, summaries
from tickloom.operators.price_files import file_rows, skipped_files, validate_files
from tickloom.plans import reporting
from tickloom.schemas import TEXT_FILES_SCHEMA
from tickloom.sources.csv_files import read_csv_files
from tickloom.sources.partitioned import read_table
from tickloom.sources.pieces import CHUNK_BYTES_CONFIG_KEY
from tickloom.streaming import bars, feeds

HEADER = b"date,ticker,open,high,low,close,volume,note\n"
BAR = b"2024-01-0%d,A,1,1,1,1,1,%b\n"

CSV_EXPORTS = {
    "line break.csv": HEADER + BAR % (1, b'"one\n""two"",\n\nthree"'),
    "latin-1.csv": HEADER + BAR % (2, b"caf\xe9") + BAR % (3, b""),
    "header twice.csv": HEADER * 2 + BAR % (4, b""),
    "blank.csv": b" \n\t\r\n\xc2\xa0\n",
    "empty.csv": b"",
    "_under/.dot 50%+.csv": b"\xef\xbb\xbf\r\n"
    + (HEADER + BAR % (5, b"")).replace(b"\n", b"\r\n"),
    "unclosed.csv": HEADER + BAR % (6, b'"never') + BAR % (7, b'""') + BAR % (8, b""),
    "wide.csv": HEADER.decode().encode("utf-16"),
}
EXPECTED_FILE_STATUSES = [
    ("line break.csv", "ok", None, 1, 0, 1),
    ("latin-1.csv", "ok", None, 2, 0, 2),
    ("header twice.csv", "ok", None, 2, 0, 1),
    ("blank.csv", "empty", None, 0, 0, 0),
    ("empty.csv", "empty", None, 0, 0, 0),
    ("_under/.dot 50%+.csv", "ok", None, 1, 0, 1),
    ("unclosed.csv", "ok", None, 3, 0, 3),
    ("wide.csv", "unreadable", None, 0, 0, 0),
]


@pytest.fixture(params=[3, 50, 1 << 23])
def any_piece_size(spark, request):
    spark.conf.set(CHUNK_BYTES_CONFIG_KEY, request.param)
    yield
    spark.conf.unset(CHUNK_BYTES_CONFIG_KEY)


def _write_folder_and_table(tmp_path: Path, files: dict[str, bytes]) -> tuple[str, str]:
    def decode_content(name: str, data: bytes) -> str | None:
        data = gzip.decompress(data) if name.endswith(".gz") else data
        return None if b"\0" in data else data.decode("utf-8-sig", "replace")

    rows = [(name, decode_content(name, data)) for name, data in files.items()]
    ignored_files = {
        "_SUCCESS": b"",
        ".x.csv.crc": b"crc",
        "_temporary/0/half.csv": HEADER,
    }
    folder = write_files(tmp_path / "folder", files | ignored_files)
    return folder, write_parquet(tmp_path / "packed.parquet", rows, TEXT_FILES_SCHEMA)


def test_csv_folder_matches_packed_table_at_any_chunk_size(
    spark, tmp_path, any_piece_size
):
    rng, files = random.Random(0), dict(CSV_EXPORTS)
    tokens = [b'"', b'"', b'""', b",", b',"', b"\n", b"\n", b"\r\n", b"\r", b" ", b"x"]
    tokens.append(BAR % (9, b""))
    for i in range(120):
        prefix = rng.choice([HEADER, HEADER, b"", b'\xef\xbb\xbf"a\nb",'])
        data = prefix + b"".join(rng.choices(tokens, k=25))
        files |= {f"random/{i}.csv": data, f"random/{i}.gz": gzip.compress(data)}
    from_folder, from_table = (
        read_csv_files(spark, path) for path in _write_folder_and_table(tmp_path, files)
    )
    for report in (
        file_rows,
        skipped_files,
        lambda parsed: parsed.rows.dropna(subset="cells"),
    ):
        actual, expected = (
            sorted(to_tuples(report(parsed)), key=repr)
            for parsed in (from_folder, from_table)
        )
        assert actual and actual == expected
    statuses = to_tuples(validate_files(from_folder))
    assert assert_same_rows(statuses, validate_files(from_table)) == len(files)
    assert set(EXPECTED_FILE_STATUSES) <= set(statuses)


@pytest.mark.parametrize("any_piece_size", [20], indirect=True)
def test_stream_loads_or_reports_every_file_after_restart(
    spark, tmp_path, any_piece_size
):
    paths = (
        write_files(tmp_path / "landing", CSV_EXPORTS),
        f"{tmp_path}/bars",
        f"{tmp_path}/checkpoint",
    )

    def simulate_crash(*_) -> None:
        raise RuntimeError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(feeds, "record", simulate_crash)
        bars.follow_price_files(spark, *paths).awaitTermination()
    write_files(tmp_path / "landing", {"_late.csv": HEADER + BAR % (9, b"")})
    bars.follow_price_files(spark, *paths).awaitTermination()
    days = [row[0].day for row in to_tuples(read_table(spark, paths[1], "bars"))]
    assert sorted(days) == list(range(1, 10))
    expected_skipped = [
        status[:3] for status in EXPECTED_FILE_STATUSES if status[1] != "ok"
    ]
    assert_same_rows(
        read_table(spark, f"{paths[1]}.skipped", "skipped files"), expected_skipped
    )


RUN_FILES = {
    "_r5/metadata.txt": b"hostname=b\xf6x\nmodel=baseline\nlimit=5\nexit_code=1\n",
    "_r5/model_metrics.csv": b"",
    "_r5/backup/model_metrics.csv": b"model\nstale\n",
    "_r5/stage_times.csv": b'stage,note\ntrain,"two\nlines"\n'
    + b"backtest,again\n" * 9,
    "_r5/run.log": b"\xef\xbb\xbfERROR first\r\nValueError: second \rgoing on\n\n",
    "bare/metadata.txt": b"",
    "bare/run.log": b"",
    ".dot/benchmark_results.csv": b"engine\n" + b"spark\n" * 20 + b"too,long\n",
    ".dot/run.log": b"\0\0",
}


@pytest.mark.parametrize("any_piece_size", [16], indirect=True)
def test_archive_folder_matches_packed_table(spark, tmp_path, any_piece_size):
    def collect_reports(path: str) -> list[list[tuple]]:
        run_archive = reporting.read_archive(spark, path)
        results = reporting.read_results(spark, path)
        report_dfs = (
            run_archive.runs.select(
                *archive.LINEAGE_COLUMNS, "has_metadata", "file_count", "model_path"
            ),
            summaries.explode_result_cells(results),
            summaries.find_result_problems(results),
            run_reports.extract_failure_reasons(run_archive),
        )
        return [sorted(to_tuples(df), key=repr) for df in report_dfs]

    from_folder, from_table = map(
        collect_reports, _write_folder_and_table(tmp_path, RUN_FILES)
    )
    assert from_folder == from_table
    runs, _, problems, reasons = from_folder
    assert runs[1] == (
        "_r5",
        5,
        "baseline",
        None,
        "b�x",
        None,
        True,
        5,
        "_r5/model_metrics.csv",
    )
    assert ("_r5", "model", "_r5/model_metrics.csv", "empty") in problems
    assert reasons == [
        (".dot", "unrecorded", None, "unreadable", 0, None, None),
        ("_r5", "failed", "1", "ok", 2, "ValueError: second", "going on"),
        ("bare", "unrecorded", None, "ok", 0, None, None),
    ]


def test_file_over_column_limit_is_reported_without_data_loss(spark, tmp_path):
    header = ",".join(f"c{i:05d}" for i in range(20_001))
    files = [("a/model_metrics.csv", f"{header}\nfirst{',' * 20_000}last\n")]
    files += [(f"{run}/model_metrics.csv", "model,note\nx,kept\n") for run in "bc"]
    archive_path = write_parquet(tmp_path / "archive.parquet", files, TEXT_FILES_SCHEMA)
    assert reporting.summarize_archive(spark, archive_path, str(tmp_path)).count() == 6
    rows = {
        row["run_id"]: row
        for row in read_report(tmp_path / "summary_model_metrics.csv")
    }
    assert (rows["a"]["c00000"], rows["b"]["note"]) == ("first", "kept")
    assert rows["a"]["other_cells"] == '[{"name":"c20000","value":"last"}]'
    problems = read_report(tmp_path / "summary_problems.csv")
    assert [
        row["run_id"] for row in problems if row["problem"] == "too_many_columns"
    ] == ["a"]
