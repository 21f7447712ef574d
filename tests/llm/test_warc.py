"""Test WARC write/read round trips. All pages and corrupt records are synthetic."""

import base64
import gzip
import hashlib
import random
import zlib

import pytest

from floodgauge.llm import queries, warc_format
from floodgauge.llm.warc_reading import build_capture_index, read_archives
from floodgauge.llm.warc_writing import ArchiveLayout, write_archives
from floodgauge.sources.workspace import create_local_dataframe
from tests.llm.corpus import (
    to_sorted_tuples,
    generate_random_text,
    add_conflicting_columns,
)

TINY_LAYOUT = ArchiveLayout(segment_bytes=150, chunk_bytes=40)
NESTED_WARC_PAYLOAD = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\n0\r\n\r\n" * 9
)
CHUNKED_RESPONSE_HEADERS = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"


def create_pages_df(spark, rows):
    return create_local_dataframe(
        spark, rows, "page_id long, url string, html string"
    ).coalesce(3)


def get_payload_length_and_digest(html):
    payload = (html or "").encode()
    return len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_raw_record(block, **fields):
    lines = [
        f"WARC-{name.replace('_', '-')}: {value}\r\n" for name, value in fields.items()
    ]
    lines += ["Content-Type: application/http\r\n", f"Content-Length: {len(block)}"]
    header = f"WARC/1.0\r\n{''.join(lines)}"
    return b"%b\r\n\r\n%b\r\n\r\n" % (header.encode(), block)


def build_raw_segments(record_id, block, total=None):
    segments = [block[offset : offset + 5] for offset in range(0, len(block), 5)]
    yield build_raw_record(
        segments[0], Type="response", Record_ID=record_id, Segment_Number=1
    )
    for segment_number, segment in enumerate(segments[1:], 2):
        length_field = (
            {"Segment_Total_Length": total or len(block)}
            if segment_number == len(segments)
            else {}
        )
        segment_fields = {
            "Segment_Origin_ID": record_id,
            "Segment_Number": segment_number,
        }
        yield build_raw_record(
            segment, Type="continuation", **segment_fields, **length_field
        )


@pytest.mark.parametrize(
    ("body", "payload"),
    [
        (
            b"3\r\nabc\r\nA;note=1\r\n0\r\n\r\n56789\r\n0\r\nX: y\r\n\r\n",
            b"abc0\r\n\r\n56789",
        ),
        (b"2\nab\n0\n\n", b"ab"),
        (b"0\r\n\r\n", b""),
        (b"3\r\nabc\r\n", None),
        (b"2\r\nabc\r\n0\r\n\r\n", None),
        (b"ffffffffffffffff\r\nabc", None),
        (b"-1\r\n\r\n", None),
    ],
)
def test_chunked_framing(body, payload):
    assert warc_format.extract_http_payload(CHUNKED_RESPONSE_HEADERS + body) == payload


def test_round_trip_with_revisits_and_edge_case_rows(strained, tmp_path):
    texts = {
        1: "é😀" * 200,
        2: NESTED_WARC_PAYLOAD,
        3: None,
        4: generate_random_text(20_000, "long"),
        5: "copy",
    }
    texts[2**63 - 1] = "\0\n"
    rows = [
        (page_id, f"https://example.org/{page_id}", html)
        for page_id, html in texts.items()
    ]
    rows += [
        rows[0],
        (None, None, "nameless"),
        (None, "a\r\nWARC-Type: x", "copy"),
        (6, "", ""),
    ]
    rows += [(page_id, None, "copy") for page_id in range(100, 150)]
    write_archives(
        add_conflicting_columns(create_pages_df(strained, rows)),
        str(tmp_path / "out"),
        TINY_LAYOUT,
    )

    records_df = read_archives(strained, str(tmp_path / "out"))
    responses = (
        records_df.filter("record_type = 'response'")
        .select("page_id", "payload")
        .collect()
    )
    texts[None] = "nameless"
    assert dict(responses) == {
        page_id: (html or "").encode() for page_id, html in texts.items()
    }

    expected = [
        (page_id, *get_payload_length_and_digest(html), "response", None, "ok")
        for page_id, html in texts.items()
    ]
    expected += [
        (page_id, *get_payload_length_and_digest("copy"), "revisit", 5, "ok")
        for page_id in [None, *range(100, 150)]
    ]
    expected += [(6, *get_payload_length_and_digest(""), "revisit", 3, "ok")]
    assert to_sorted_tuples(
        build_capture_index(records_df).drop("target_uri")
    ) == to_sorted_tuples(expected)


def test_writes_one_gzip_member_per_record_and_respects_min_revisit_size(
    spark, tmp_path
):
    rows = [(1, "u", "ab"), (2, "v", "ab"), (3, "w", "abc"), (4, "x", "abc")]
    write_archives(
        create_pages_df(spark, rows),
        str(tmp_path / "out"),
        ArchiveLayout(least_revisit_bytes=3),
    )
    content = b"".join(file.read_bytes() for file in tmp_path.glob("out/*.warc.gz"))
    type_headers = []
    while content:
        decompressor = zlib.decompressobj(wbits=31)
        version, type_header, *_ = decompressor.decompress(content).split(b"\r\n")
        assert decompressor.eof and version == b"WARC/1.1"
        content = decompressor.unused_data
        type_headers.append(type_header)
    assert sorted(type_headers) == [b"WARC-Type: response"] * 3 + [
        b"WARC-Type: revisit"
    ]


def test_reassembles_unordered_segments_across_files_and_reports_errors(
    spark, tmp_path
):
    block = CHUNKED_RESPONSE_HEADERS + b"4\r\nsome\r\n5\r\n text\r\n0\r\n\r\n"
    complete, missing_middle, missing_first, missing_last, conflicting = (
        list(build_raw_segments(record_id, block))
        for record_id in ("whole", "gap", "headless", "endless", "forked")
    )
    records = [
        *complete,
        complete[3],
        *missing_middle[:4],
        *missing_middle[5:],
        *missing_first[1:],
        *missing_last[:-1],
        *conflicting,
    ]
    records += [
        build_raw_record(
            b"other", Type="continuation", Segment_Origin_ID="forked", Segment_Number=2
        ),
        *build_raw_segments("short", block, total=len(block) + 1),
        *build_raw_segments("unframed", block[:-6]),
        build_raw_record(
            block,
            Type="response",
            Record_ID="altered",
            Payload_Digest="sha1:" + "A" * 32,
        ),
        build_raw_record(
            b"", Type="revisit", Record_ID="orphan", Refers_To="lost", Page_ID=1
        ),
    ]
    random.Random(1).shuffle(records)
    truncated_record = build_raw_record(block, Type="response", Record_ID="cut")[:-20]
    (tmp_path / "a.warc").write_bytes(b"".join(records[::2]) + truncated_record)
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(b"".join(records[1::2])))

    records_df = read_archives(spark, str(tmp_path))
    assert to_sorted_tuples(records_df.select("record_id", "status", "payload")) == [
        ("altered", "wrong_digest", None),
        ("cut", "damaged_record", None),
        ("endless", "missing_segment", None),
        ("forked", "conflicting_segments", None),
        ("gap", "missing_segment", None),
        ("headless", "missing_segment", None),
        ("orphan", "ok", None),
        ("short", "wrong_total_length", None),
        ("unframed", "bad_framing", None),
        ("whole", "ok", b"some text"),
    ]
    assert (
        build_capture_index(records_df).filter("page_id = 1").first().status
        == "missing_original"
    )


def test_empty_table(spark, tmp_path):
    write_archives(create_pages_df(spark, []), str(tmp_path / "out"))
    assert (
        build_capture_index(read_archives(spark, str(tmp_path / "out"))).collect() == []
    )


def test_recorded_pages(spark, recorded):
    rows = queries.read_table(spark, recorded, "pages").orderBy("page_id").collect()
    first_id_by_html = {row.html: row.page_id for row in reversed(rows)}
    expected = [
        (
            (page_id, *get_payload_length_and_digest(html), "response", None)
            if first_id_by_html[html] == page_id
            else (
                page_id,
                *get_payload_length_and_digest(html),
                "revisit",
                first_id_by_html[html],
            )
        )
        for page_id, _, html in rows
    ]
    results = queries.archive_round_trip(spark, recorded).collect()
    assert to_sorted_tuples(row[:5] for row in results) == to_sorted_tuples(expected)
