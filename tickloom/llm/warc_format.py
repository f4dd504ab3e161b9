"""Encode and parse individual WARC 1.1 records (ISO 28500)."""

import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Characters allowed unescaped in a URI, in addition to letters, digits and "_.-~".
_URI_CHARACTERS = "!#$%&'()*+,/:;=?@[]"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_CHUNKED = re.compile(rb"(?im)^transfer-encoding:.*\bchunked")
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")


def escape_header_uri(url: str | None) -> str:
    """Percent-encode a URL to prevent header injection. Return ``about:blank`` if it is missing."""
    return quote(url, _URI_CHARACTERS) if url else "about:blank"


def build_http_header(content_length: int, content_type: str) -> bytes:
    fields = f"Content-Type: {content_type}\r\nContent-Length: {content_length}\r\n"
    return f"HTTP/1.1 200 OK\r\n{fields}\r\n".encode()


def encode_record(
    fields: Mapping[str, object], block: bytes, compression_level: int
) -> bytes:
    """Encode a record as its own gzip member so readers can seek to it. Null fields are omitted."""
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    header = f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode()
    return zlib.compress(header + block + b"\r\n\r\n", compression_level, _GZIP_WBITS)


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield ``(fields, block)`` per record in a decompressed stream, with lowercase field names."""
    while version := stream.readline():
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"Expected a WARC record, found {version[:40]!r}")
        fields, name = {}, ""
        while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
            if line[0] in " \t" and name:
                fields[name] += " " + line.strip()
            else:
                name, _, value = line.partition(":")
                fields[name := name.lower()] = value.strip()
        if not fields.get("content-length", "").isdecimal():
            raise ValueError("A WARC record has no valid Content-Length")
        block = stream.read(int(fields["content-length"]))
        if len(block) < int(fields["content-length"]):
            raise ValueError("A WARC record is cut off")
        yield fields, block


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode chunked transfer encoding, returning the body unchanged if it does not parse.

    Some crawlers store the decoded body but keep the ``Transfer-Encoding`` header.
    """
    chunks, position = [], 0
    while size_match := _CHUNK_SIZE.match(body, position):
        chunk_end = size_match.end() + int(size_match[1], 16)
        if chunk_end == size_match.end():
            return b"".join(chunks)
        chunks.append(body[size_match.end() : chunk_end])
        position = min(chunk_end + 2, len(body))
    return body


def extract_payload(fields: Mapping[str, str], block: bytes) -> bytes:
    """Return the block with any HTTP header and chunked transfer encoding removed."""
    if not fields.get("content-type", "").startswith("application/http"):
        return block
    http_header, _, body = block.partition(b"\r\n\r\n")
    return _decode_chunked_body(body) if _CHUNKED.search(http_header) else body


def declared_digest(fields: Mapping[str, str]) -> str | None:
    """Return the payload digest declared in the record header, as lowercase ``algorithm:value``.

    Return None for "not modified" responses, as some crawlers declare the digest of the empty body.
    """
    if fields.get("warc-profile", "").endswith("/server-not-modified"):
        return None
    return fields.get("warc-payload-digest", "").lower() or None
