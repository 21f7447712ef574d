"""Reads WARC files, reassembling segmented records and decoding chunked transfer encoding.

Spark streams plain or gzipped files of any size from any file system it supports. Only segments
are shuffled; unsegmented records stay in the task that read them.
"""

from collections.abc import Iterator
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat_ws,
    isnull,
    length,
    lit,
    min_by,
    nullif,
    octet_length,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from floodgauge.llm import warc_format
from floodgauge.llm.frames import indices, materialise, array_sum

OK = "ok"
DAMAGED = "damaged_record"
MISSING_SEGMENT = "missing_segment"
CONFLICTING_SEGMENTS = "conflicting_segments"
WRONG_LENGTH = "wrong_total_length"
BAD_FRAMING = "bad_framing"
WRONG_DIGEST = "wrong_digest"
MISSING_ORIGINAL = "missing_original"

# Map column names to their source WARC header fields.
_TEXT_FIELDS = {
    "record_type": "warc-type",
    "target_uri": "warc-target-uri",
    "date": "warc-date",
    "content_type": "content-type",
    "refers_to": "warc-refers-to",
    "stated_digest": "warc-payload-digest",
}
_NUMBER_FIELDS = {
    "page_id": "warc-page-id",
    "segment": "warc-segment-number",
    "total_length": "warc-segment-total-length",
}
_METADATA_TYPES = dict.fromkeys(_TEXT_FIELDS, pa.string()) | {"page_id": pa.int64()}
_COMMON_TYPES = {"record_id": pa.string()} | _METADATA_TYPES | {"status": pa.string()}
_SEGMENT_SCHEMA = pa.schema(
    _COMMON_TYPES | dict.fromkeys(_NUMBER_FIELDS, pa.int64()) | {"block": pa.binary()}
)
_RECORD_SCHEMA = pa.schema(
    _COMMON_TYPES | {"payload": pa.binary(), "payload_digest": pa.string()}
)
_ROWS_PER_BATCH = 256

Batches = Iterator[pa.RecordBatch]


def _iter_raw_records(batches: Batches, segmented: bool) -> Iterator[dict]:
    """Yield raw segments if `segmented` is true, otherwise raw unsegmented records."""
    fragments = (pair for batch in batches for pair in zip(*batch.to_pydict().values()))
    for _, split_fragments in groupby(fragments, itemgetter(0)):
        for fields, block in warc_format.parse_records(
            map(itemgetter(1), split_fragments)
        ):
            origin_id = fields.get("warc-segment-origin-id") or fields.get(
                "warc-record-id"
            )
            if segmented == bool(origin_id and "warc-segment-number" in fields):
                status = DAMAGED if block is None else OK
                parse_int_field = partial(warc_format.number_in, fields)
                yield (
                    {"record_id": origin_id, "block": block, "status": status}
                    | {name: fields.get(field) for name, field in _TEXT_FIELDS.items()}
                    | {
                        name: parse_int_field(field)
                        for name, field in _NUMBER_FIELDS.items()
                    }
                )


def _with_payload(record: dict) -> dict:
    if record["status"] != OK or record["record_type"] == "revisit":
        return record
    block = record["block"]
    is_http = (record["content_type"] or "").startswith("application/http")
    payload = warc_format.extract_http_payload(block) if is_http else block
    if payload is None:
        return record | {"status": BAD_FRAMING}
    digest = warc_format.sha1_base32(payload)
    algorithm, _, expected_digest = (
        (record["stated_digest"] or "").upper().partition(":")
    )
    if (
        algorithm == "SHA1"
        and len(expected_digest) == len(digest)
        and expected_digest != digest
    ):
        # Some crawlers compute the digest before removing the body's transfer encoding.
        if expected_digest != warc_format.sha1_base32(
            block.partition(warc_format.BLANK_LINE)[2]
        ):
            return record | {"status": WRONG_DIGEST}
    return record | {"payload": payload, "payload_digest": digest}


def _as_batches(rows: Iterator[dict], schema: pa.Schema) -> Batches:
    return (
        pa.RecordBatch.from_pylist(batch, schema)
        for batch in batched(rows, _ROWS_PER_BATCH)
    )


def _read(batches: Batches, segmented: bool) -> Batches:
    records = _iter_raw_records(batches, segmented)
    if segmented:
        return _as_batches(records, _SEGMENT_SCHEMA)
    return _as_batches(map(_with_payload, records), _RECORD_SCHEMA)


def _decode(batches: Batches) -> Batches:
    records = (record for batch in batches for record in batch.to_pylist())
    return _as_batches(map(_with_payload, records), _RECORD_SCHEMA)


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Group segments by origin ID, concatenate them in order and validate the result.

    Each group is a single record, so it fits in one row.
    """
    # Strings preserve arbitrary bytes and, unlike binary values, can be compared and concatenated.
    segment = struct("segment", col("block").cast("string").alias("block"))
    grouped = segments.groupBy("record_id").agg(
        min_by(struct(*_METADATA_TYPES), "segment").alias("first"),
        sort_array(collect_set(segment)).alias("parts"),
        F.max("total_length").alias("total_length"),
        bool_or((col("status") == DAMAGED) | isnull("segment")).alias("is_damaged"),
    )
    numbers = col("parts.segment")
    blocks = col("parts.block")
    has_gap = numbers != transform(
        indices(size(numbers)), lambda i: (i + 1).cast("long")
    )
    status = (
        when(col("is_damaged"), DAMAGED)
        .when(size(array_distinct(numbers)) < size(numbers), CONFLICTING_SEGMENTS)
        .when(has_gap | isnull("total_length"), MISSING_SEGMENT)
        .when(
            array_sum(transform(blocks, octet_length)) != col("total_length"),
            WRONG_LENGTH,
        )
        .otherwise(OK)
    )
    block = concat_ws("", blocks).cast("binary")
    return grouped.select(
        "record_id", "first.*", status.alias("status"), block.alias("block")
    )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the WARC files at `path` into one row per record, even if its segments span files.

    Columns: `record_id`, `record_type`, `target_uri`, `date`, `content_type`, `refers_to`,
    `stated_digest`, `page_id`, `status`, `payload` and `payload_digest`. The last two are null for
    revisits and when `status` is not `ok`; invalid records are flagged rather than dropped.
    Segments are deduplicated. Missing fields are null, and a folder with no records yields no rows.
    """
    fragments = spark.read.text(
        path, lineSep=warc_format.RECORD_DELIMITER.decode()
    ).select(
        xxhash64("_metadata.file_path", "_metadata.file_block_start").alias("split"),
        col("value").cast("binary").alias("piece"),
    )
    record_schema = from_arrow_schema(_RECORD_SCHEMA)
    segment_schema = from_arrow_schema(_SEGMENT_SCHEMA)
    unsegmented = fragments.mapInArrow(partial(_read, segmented=False), record_schema)
    reassembled = _reassemble_segments(
        fragments.mapInArrow(partial(_read, segmented=True), segment_schema)
    )
    return unsegmented.unionByName(reassembled.mapInArrow(_decode, record_schema))


def build_capture_index(records: DataFrame) -> DataFrame:
    """Return one row per distinct response or revisit in the output of `read_archives`.

    Columns: `page_id`, `payload_bytes`, `payload_digest`, `record_type`, `refers_to` (the page ID
    of a revisit's original response), `target_uri` and `status`. The size and digest describe the
    full payload, which for a revisit is that of the original response.
    """
    captures = materialise(
        records.where(col("record_type").isin("response", "revisit"))
        .withColumn("payload_bytes", length("payload").cast("long"))
        .drop("payload")
        .distinct()
    )
    is_revisit = col("record_type") == "revisit"
    responses = captures.where(~is_revisit)
    revisits = (
        captures.where(is_revisit)
        .alias("own")
        .join(
            responses.alias("original"),
            col("own.refers_to") == col("original.record_id"),
            "left",
        )
    )
    revisit_error = nullif("own.status", lit(OK))
    status = coalesce(revisit_error, "original.status", lit(MISSING_ORIGINAL))
    revisit_index = revisits.select(
        "own.page_id",
        "original.payload_bytes",
        "original.payload_digest",
        "own.record_type",
        col("original.page_id").alias("refers_to"),
        "own.target_uri",
        status.alias("status"),
    )
    response_index = responses.withColumn("refers_to", lit(None).cast("long"))
    return response_index.select(revisit_index.columns).unionByName(revisit_index)
