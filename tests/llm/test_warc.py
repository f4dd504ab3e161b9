"""Tests for WARC round trips and interoperability. All pages are synthetic."""

import gzip
import hashlib
import re
import zlib
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import lit, substring_index

from tests.support import assert_same_rows, make_dataframe, to_tuples, write_files
from tickloom.llm import warc, warc_format

PAGES_SCHEMA = "page_id long, url string, payload binary, fetched_at timestamp"
BODY = b"<p>\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\xff\x00" + "é".encode() * 40


def _read_resolved_archives(spark, archive_dir):
    return warc.resolve_revisits(warc.read_archives(spark, str(archive_dir)))


def test_round_trip_preserves_pages_and_payloads(spark, no_broadcasts, tmp_path):
    large_payload = bytes(range(256)) * 20_000
    responses = [
        (3, "http://a/3", BODY),
        (10, None, None),
        (11, "", b""),
        *[(page_id, "http://short", b"x" * 99) for page_id in (12, 13)],
        (14, "http://just", b"x" * 100),
        (16, "http://a/\r\nWARC-Type: revisit", large_payload),
        *[(18, "http://twice", b"y" * 200)] * 2,
    ]
    revisits = [
        (page_id, f"http://b/{page_id}", BODY, 3) for page_id in range(100, 400)
    ]
    revisits += [(None, "http://0", BODY, 3), (3, "http://b/3", BODY, 3)]
    revisits += [(15, "http://just", b"x" * 100, 14), (17, None, large_payload, 16)]
    pages_df = make_dataframe(
        spark, [row[:3] for row in revisits + responses], PAGES_SCHEMA
    ).repartition(4)
    pages_df = pages_df.withColumns(
        dict.fromkeys(["digest", "second", "first_url"], lit("clash"))
    )
    manifest = warc.write_archives(pages_df, str(tmp_path / "crawl 1%"))

    def make_expected_row(record_type, page_id, _, payload, refers_to=None) -> tuple:
        payload = payload or b""
        return (
            page_id,
            record_type,
            refers_to,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            payload,
        )

    expected = [make_expected_row("response", *row) for row in responses]
    expected += [make_expected_row("revisit", *row) for row in revisits]
    columns = (
        "page_id record_type refers_to payload_bytes payload_digest payload".split()
    )
    assert_same_rows(
        _read_resolved_archives(spark, tmp_path).select(*columns), expected
    )
    assert to_tuples(manifest.groupBy().sum()) == [(len(responses), len(revisits))]


def test_records_are_gzip_members_with_standard_headers(spark, tmp_path):
    fetch_times = [datetime(2024, 1, day, 3, 4, 5, tzinfo=UTC) for day in (2, 9)]
    rows = [
        (1, "http://a/ü x", BODY, fetch_times[0]),
        (2, "http://b/", BODY, fetch_times[1]),
    ]
    warc.write_archives(
        make_dataframe(spark, rows, PAGES_SCHEMA).coalesce(1), str(tmp_path / "crawl")
    )
    data = b"".join(path.read_bytes() for path in sorted(tmp_path.glob("*/*.gz")))
    members = []
    while data:
        decompressor = zlib.decompressobj(31)
        members.append(decompressor.decompress(data))
        data = decompressor.unused_data
    records = {}
    for member in members:
        header, _, content = member.partition(b"\r\n\r\n")
        fields = dict(re.findall(r"\n([\w-]+): ([^\r]*)", header.decode()))
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and len(content) == int(fields["Content-Length"]) + 4
        )
        records[fields["WARC-Type"]] = fields | {"holds_body": BODY in content}
    response = records["response"]
    revisit = records["revisit"]
    assert (response["holds_body"], revisit["holds_body"]) == (True, False)
    assert (
        revisit["WARC-Refers-To"]
        == response["WARC-Record-ID"]
        != revisit["WARC-Record-ID"]
    )
    assert revisit["WARC-Refers-To-Target-URI"] == "http://a/%C3%BC%20x"
    assert (
        revisit["WARC-Refers-To-Date"]
        == response["WARC-Date"]
        == "2024-01-02T03:04:05Z"
    )
    assert (
        revisit["WARC-Payload-Digest"] == f"sha256:{hashlib.sha256(BODY).hexdigest()}"
    )


def test_merging_crawls_deduplicates_payloads(spark, tmp_path):
    warc.write_archives(
        make_dataframe(spark, [(5, "u", BODY), (6, "v", BODY)], PAGES_SCHEMA),
        f"{tmp_path}/in/a",
    )
    external_archive = (
        b"WARC/1.0\r\nwarc-type: response\r\nWARC-Target-URI:\r\n http://c\r\n"
        b"Content-Length: %d\r\n\r\n%b\r\n\r\n"
        b"WARC/1.0\r\nWARC-Type: revisit\r\nWARC-Refers-To: <gone>\r\nContent-Length: 0\r\n\r\n"
    ) % (len(BODY), BODY)
    write_files(tmp_path / "in", {"b/plain.warc": external_archive})
    captures_df = _read_resolved_archives(spark, tmp_path / "in")
    assert captures_df.where("payload IS NULL").count() == 1
    warc.write_archives(captures_df.where("payload IS NOT NULL"), f"{tmp_path}/merged")
    merged_df = _read_resolved_archives(spark, tmp_path / "merged").select(
        "page_id", "refers_to", "payload"
    )
    assert_same_rows(merged_df, [(5, None, BODY), (6, 5, BODY), (None, 5, BODY)])


def _make_external_record(
    record_type: str, url: str, block: bytes = b"", **headers: str
) -> bytes:
    fields = {
        "WARC-Type": record_type,
        "WARC-Target-URI": url,
        "Content-Type": "application/http",
    }
    extra_fields = {
        f"WARC-{name.replace('_', '-')}": value for name, value in headers.items()
    }
    return warc_format.encode_record(fields | extra_fields, block, 1)


def test_resolves_external_revisits_by_digest_with_record_id_fallback(spark, tmp_path):
    http_header = b"HTTP/1.1 200 OK\r\n\r\n"
    not_modified_profile = "http://netpreserve.org/warc/1.1/revisit/server-not-modified"
    responses = [
        _make_external_record(
            "response",
            "page",
            http_header + BODY,
            Payload_Digest="sha1:PAGE",
            Record_ID="<1>",
        ),
        _make_external_record(
            "response", "mirror", http_header + BODY, Payload_Digest="sha1:PAGE"
        ),
        _make_external_record(
            "response", "blank", http_header, Payload_Digest="sha1:NONE"
        ),
    ]
    revisits = [
        _make_external_record("revisit", "by digest", Payload_Digest="SHA1:page"),
        _make_external_record(
            "revisit", "stale record", Payload_Digest="sha1:PAGE", Refers_To="<gone>"
        ),
        _make_external_record(
            "revisit", "by record", Payload_Digest="md5:PAGE", Refers_To="<1>"
        ),
        _make_external_record(
            "revisit",
            "304",
            Profile=not_modified_profile,
            Payload_Digest="sha1:NONE",
            Refers_To="<1>",
        ),
        _make_external_record("revisit", "lost", Payload_Digest="sha1:OTHER"),
    ]
    write_files(
        tmp_path, {"a.warc.gz": b"".join(responses), "b.warc.gz": b"".join(revisits)}
    )
    resolved_urls = ["page", "mirror", "by digest", "stale record", "by record", "304"]
    expected = [*((url, BODY) for url in resolved_urls), ("blank", b""), ("lost", None)]
    assert_same_rows(
        _read_resolved_archives(spark, tmp_path).select("url", "payload"), expected
    )


@pytest.mark.parametrize(
    ("body", "payload"),
    [
        (b"3\r\n<p>\r\nA;x=y\r\n0\r\n\r\nhello\r\n0\r\n\r\n", b"<p>0\r\n\r\nhello"),
        (b"<p>joined by the crawler", b"<p>joined by the crawler"),
        (b"f" * 40 + b"\r\nno chunk", b"f" * 40 + b"\r\nno chunk"),
    ],
)
def test_decodes_chunked_transfer_encoding(body, payload):
    block = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: Chunked\r\n\r\n" + body
    assert (
        warc_format.extract_payload({"content-type": "application/http"}, block)
        == payload
    )


def test_reports_corrupt_files_and_keeps_preceding_records(spark, tmp_path):
    # Simulate corruption with a truncated file, a file with invalid bytes and a plain-text file.
    good = _make_external_record("response", "good")
    bad = _make_external_record("response", "bad", BODY)
    files = {
        "a": good + bad[:60],
        "b": good + bad[:10] + b"\xff" * 60,
        "c": b"text",
        "d": good,
    }
    archive_dir = write_files(
        tmp_path, {f"{name}.warc.gz": data for name, data in files.items()}
    )
    records_df = warc.resolve_revisits(
        warc.read_archives(spark, archive_dir, report_damage=True)
    )
    expected = [("response", "good")] * 3 + [
        ("damaged", f"{name}.warc.gz") for name in "abc"
    ]
    assert_same_rows(
        records_df.select("record_type", substring_index("url", "/", -1)), expected
    )


def test_handles_empty_input_and_rejects_truncated_record(spark, tmp_path):
    assert warc.write_archives(
        make_dataframe(spark, [], PAGES_SCHEMA), f"{tmp_path}/empty"
    ).isEmpty()
    assert _read_resolved_archives(spark, tmp_path / "empty").isEmpty()
    truncated = gzip.compress(b"WARC/1.1\r\nContent-Length: 9\r\n\r\nshort")
    with pytest.raises(PythonException, match="cut off"):
        warc.read_archives(
            spark, write_files(tmp_path / "bad", {"x.warc.gz": truncated})
        ).collect()
