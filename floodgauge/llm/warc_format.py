"""Serialises and parses WARC 1.1 records and the HTTP messages they contain."""

import base64
import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

BLANK_LINE = b"\r\n\r\n"
# Separates consecutive records, but may also occur inside a record.
RECORD_DELIMITER = b"\r\nWARC/1."
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_CHUNK_SIZE_LINE = re.compile(rb"([0-9A-Fa-f]{1,16})[ \t]*(?:;[^\n]*)?\r?\n")
_LINE_BREAK = re.compile(rb"\r?\n")
_HTTP_HEAD_END = re.compile(rb"\r?\n\r?\n")
_HEADER_FOLD = re.compile(r"\r?\n[ \t]+")


class Record(NamedTuple):
    """A parsed WARC record with lowercase field names. `block` is None if it is corrupt."""

    fields: dict[str, str]
    block: bytes | None


def sha1_base32(content: bytes) -> str:
    return base64.b32encode(
        hashlib.sha1(content, usedforsecurity=False).digest()
    ).decode()


def record_id(*parts: object) -> str:
    """Derive a deterministic ID from `parts`, so that a retried task writes the same records."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr(parts))}>"


def number_in(fields: Mapping[str, str], name: str) -> int | None:
    value = fields.get(name, "")
    is_int64 = re.fullmatch(r"-?[0-9]{1,19}", value) and -(2**63) <= int(value) < 2**63
    return int(value) if is_int64 else None


def _serialise_headers(start_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + BLANK_LINE


def _fields(header: bytes) -> dict[str, str]:
    lines = _HEADER_FOLD.sub(" ", header.decode(errors="replace")).split("\n")[1:]
    pairs = (line.partition(":") for line in lines)
    return {
        name.strip().lower(): value.strip() for name, colon, value in pairs if colon
    }


def build_http_headers(content_length: int, is_chunked: bool = False) -> bytes:
    framing = (
        {"Transfer-Encoding": "chunked"}
        if is_chunked
        else {"Content-Length": content_length}
    )
    return _serialise_headers(
        "HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8"} | framing
    )


def build_http_response(payload: bytes, chunk_bytes: int) -> bytes:
    """Build an HTTP response, using chunked transfer encoding for payloads over `chunk_bytes`."""
    if len(payload) <= chunk_bytes:
        return build_http_headers(len(payload)) + payload
    chunks = [payload[i : i + chunk_bytes] for i in range(0, len(payload), chunk_bytes)]
    encoded_chunks = (b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])
    return build_http_headers(len(payload), is_chunked=True) + b"".join(encoded_chunks)


def decode_chunked_body(body: bytes) -> bytes | None:
    """Decode a chunked body, discarding extensions and trailers. Return None if malformed."""
    chunks, offset = [], 0
    while size_line := _CHUNK_SIZE_LINE.match(body, offset):
        size = int(size_line[1], 16)
        if size == 0:
            return b"".join(chunks)
        end = size_line.end() + size
        if end > len(body) or not (terminator := _LINE_BREAK.match(body, end)):
            return None
        chunks.append(body[size_line.end() : end])
        offset = terminator.end()
    return None


def extract_http_payload(message: bytes) -> bytes | None:
    """Return the body with any chunked encoding removed, or None if the message is malformed."""
    header_end = _HTTP_HEAD_END.search(message)
    if not header_end:
        return None
    encoding = _fields(message[: header_end.start()]).get("transfer-encoding", "")
    body = message[header_end.end() :]
    return (
        decode_chunked_body(body)
        if body and encoding.lower().endswith("chunked")
        else body
    )


def serialise_record(fields: Mapping[str, object], block: bytes) -> bytes:
    headers = {**fields, "WARC-Block-Digest": f"sha1:{sha1_base32(block)}"}
    return (
        _serialise_headers("WARC/1.1", headers | {"Content-Length": len(block)})
        + block
        + BLANK_LINE
    )


def serialise_segments(
    fields: Mapping[str, object], block: bytes, segment_bytes: int
) -> Iterator[bytes]:
    """Yield one record, or a first segment and continuation records if the block is too large."""
    if len(block) <= segment_bytes:
        yield serialise_record(fields, block)
        return
    yield serialise_record({**fields, "WARC-Segment-Number": 1}, block[:segment_bytes])
    origin_id = fields["WARC-Record-ID"]
    for segment_number, start in enumerate(
        range(segment_bytes, len(block), segment_bytes), 2
    ):
        end = start + segment_bytes
        continuation_fields = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": record_id(origin_id, segment_number),
            "WARC-Date": fields["WARC-Date"],
            "WARC-Target-URI": fields["WARC-Target-URI"],
            "WARC-Segment-Origin-ID": origin_id,
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": len(block) if end >= len(block) else None,
        }
        yield serialise_record(continuation_fields, block[start:end])


def parse_records(fragments: Iterable[bytes]) -> Iterator[Record]:
    """Parse a file split on `RECORD_DELIMITER`, rejoining records that contain the delimiter."""
    buffer = bytearray()
    for fragment in fragments:
        buffer += RECORD_DELIMITER + fragment if buffer else fragment
        header_end = buffer.find(BLANK_LINE)
        if header_end < 0:
            continue
        fields = _fields(buffer[:header_end])
        start = header_end + len(BLANK_LINE)
        length = number_in(fields, "content-length")
        if length is None or length < 0:
            yield Record(fields, None)
        elif len(buffer) >= start + length:
            length_matches = not buffer[start + length :].strip()
            yield Record(
                fields,
                bytes(buffer[start : start + length]) if length_matches else None,
            )
        else:
            continue
        buffer = bytearray()
    if buffer.strip():
        yield Record(_fields(buffer.partition(BLANK_LINE)[0]), None)
