"""Writes web pages as WARC files, deduplicating payloads with revisit records."""

import gzip
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    length,
    lit,
    sha2,
    struct,
    unhex,
)

from floodgauge.llm import warc_format
from floodgauge.llm.frames import materialise_for_join
from floodgauge.sources.files import Location

# A gzip member ends with the most significant byte of its uncompressed size, which is zero for
# sizes below this limit.
_MEMBER_LIMIT = 1 << 24
_URI_PUNCTUATION = "%/:=&?~#+!$,;'@()*[]"


@dataclass(frozen=True)
class ArchiveLayout:
    """Size thresholds for segmentation, chunked encoding and revisits, plus the gzip level."""

    segment_bytes: int = 32 * 1024
    chunk_bytes: int = 8 * 1024
    least_revisit_bytes: int = 0
    compression_level: int = 1

    def __post_init__(self):
        if not 0 < self.segment_bytes <= _MEMBER_LIMIT // 2 or self.chunk_bytes < 1:
            raise ValueError(
                "segments hold from 1 byte to 8 MiB, and chunks at least 1 byte"
            )


def _encode_uri(url: str | None) -> str:
    return quote(url, _URI_PUNCTUATION) if url else "about:blank"


def _serialise_page(page: dict, date: str, layout: ArchiveLayout) -> Iterator[bytes]:
    payload = page["payload"]
    capture = page["capture"]
    original = page["first"] or page["capture"]
    digest = warc_format.sha1_base32(payload)
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": warc_format.record_id(
            capture["page_id"], capture["url"], digest
        ),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_uri(capture["url"]),
        "WARC-Page-ID": capture["page_id"],
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http;msgtype=response",
    }
    if capture == original:
        block = warc_format.build_http_response(payload, layout.chunk_bytes)
    else:
        block = warc_format.build_http_headers(len(payload))
        fields |= {
            "WARC-Type": "revisit",
            "WARC-Profile": warc_format.IDENTICAL_PAYLOAD,
            "WARC-Refers-To": warc_format.record_id(
                original["page_id"], original["url"], digest
            ),
            "WARC-Refers-To-Target-URI": _encode_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    return warc_format.serialise_segments(fields, block, layout.segment_bytes)


def _gzip_without_final_byte(record: bytes, level: int) -> bytes:
    """Gzip a record, omitting the final zero byte, which Spark writes as the line separator."""
    if len(record) >= _MEMBER_LIMIT:
        raise ValueError("a record's header is longer than 8 MiB")
    return gzip.compress(record, level, mtime=0)[:-1]


def _with_first_capture(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Add the `first` capture of each duplicated payload of at least `min_bytes` bytes."""
    payload = coalesce("html", lit("")).cast("binary")
    captures = pages.select(
        struct(isnull("page_id").alias("unnamed"), "page_id", "url").alias("capture"),
        payload.alias("payload"),
        unhex(sha2(payload, 256)).alias("content"),
    )
    duplicates = (
        captures.filter(length("payload") >= min_bytes)
        .groupBy("content")
        .agg(F.min("capture").alias("first"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    joined = captures.join(
        materialise_for_join(duplicates.drop("copies")), "content", "left"
    )
    return joined.drop("content")


def write_archives(
    pages: DataFrame,
    output_dir: str,
    layout: ArchiveLayout = ArchiveLayout(),
    captured_at: datetime | None = None,
) -> None:
    """Write `pages` (`page_id`, `url`, `html`) to a new directory, one `.warc.gz` file per task.

    Among pages with identical payloads, the lowest ID is written as a response and the rest as
    revisits; null IDs sort last and the URL breaks ties. Null HTML becomes an empty payload, a null
    URL becomes `about:blank`, and large pages are segmented. Duplicate rows produce duplicate
    records. Other columns are ignored. Spark commits the files, so a failed task leaves no partial
    output.
    """
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def build_gzip_members(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = (
                record
                for page in batch.to_pylist()
                for record in _serialise_page(page, date, layout)
            )
            compressed = [
                _gzip_without_final_byte(record, layout.compression_level)
                for record in records
            ]
            yield pa.record_batch({"member": pa.array(compressed, pa.binary())})

    captures = _with_first_capture(pages, layout.least_revisit_bytes)
    gzip_members = captures.mapInArrow(build_gzip_members, "member binary")
    gzip_members.select(col("member").cast("string")).write.text(
        output_dir, lineSep="\0"
    )
    for file in Location(pages.sparkSession, output_dir).glob("part-*.txt"):
        if file.size():
            file.move_to(file.parent / f"{file.name.removesuffix('.txt')}.warc.gz")
