"""Test line parsing one edge case at a time. All lines are synthetic, some deliberately malformed."""

from datetime import datetime

import pytest

from floodgauge.sources.catalog import parse_catalog_entries, find_malformed_lines
from floodgauge.sources.wire import decode_live_records, decode_records, with_outcome
from floodgauge.sources.workspace import create_local_dataframe
from tests.support.building import line

# Case name -> (line, expected outcome in a capture, whether it decodes in the live feed).
CASES = {
    "plain": (line(), "kept", True),
    "unquoted": (line().replace('"', ""), "kept", True),
    "quote inside a number": (line(packets='1"2'), "kept", True),
    "extra fields": (line() + ';"x"' * 500, "kept", True),
    "empty": ("", "blank", False),
    "only quotes and separators": ('"";"";;', "blank", False),
    "one space": (" ", "short", False),
    "header": ('"stime";"flgs"', "header", False),
    "two fields": ('"1";"e"', "short", False),
    "no labels": (line(attack="", category="", subcategory=""), "short", True),
    "empty label before others": (line(attack=""), "kept", True),
    "cut after the rate": (";".join(line().split(";")[:31]), "short", True),
    "cut before the rate": (";".join(line().split(";")[:30]), "short", False),
    "cut after the label": (";".join(line().split(";")[:35]), "kept", True),
    "other protocol": (line(protocol="arp"), "protocol", False),
    "upper-case protocol": (line(protocol="TCP"), "protocol", False),
    "hex port": (line(source_port="0x0303"), "source_port", False),
    "padded port": (line(source_port=" 1"), "source_port", False),
    "port with a line break": (line(source_port="1\n"), "source_port", False),
    "decimal port": (line(destination_port="2.0"), "destination_port", False),
    "other digits": (line(packets="١٢"), "packets", False),
    "signed integers": (line(packets="+2", bytes="-0"), "kept", True),
    "greatest integer": (line(bytes=2**63 - 1), "kept", True),
    "oversized integer": (line(bytes=2**63), "bytes", False),
    "bare points": (line(duration=".5", rate="5."), "kept", True),
    "padded exponent": (line(rate=" -1E+3 "), "kept", True),
    "lone point": (line(duration="."), "duration", False),
    "suffix": (line(duration="12d"), "duration", False),
    "hex float": (line(duration="0x1p3"), "duration", False),
    "tab": (line(duration="\t1"), "duration", False),
    "endless digits": (line(duration="1" * 200_000 + "x"), "duration", False),
    "nan": (line(rate="NaN"), "rate", False),
    "overflow": (line(rate="1e999"), "rate", False),
    "bad start": (line(start_time="--:--"), "start_time", True),
    "first year": (line(start_time="-62135596800"), "kept", True),
    "year zero": (line(start_time="-62135596801"), "start_time", True),
    "last year": (line(end_time="253402300799.5"), "kept", True),
    "year 10000": (line(end_time="253402300800"), "end_time", True),
    "first fault wins": (
        line(start_time="x", protocol="arp", rate=""),
        "start_time",
        False,
    ),
}


def create_lines_df(spark, lines, id_column="line_id"):
    return create_local_dataframe(
        spark, enumerate(lines), f"{id_column} bigint, line string"
    )


@pytest.fixture(scope="module")
def verdicts(spark):
    lines_df = create_lines_df(spark, [text for text, *_ in CASES.values()])
    outcomes = {row.line_id: row.outcome for row in with_outcome(lines_df).collect()}
    capture_ids = {
        row.line_id for row in decode_records(lines_df).select("line_id").collect()
    }
    live_ids = {row.line_id for row in decode_live_records(lines_df).collect()}
    return {
        case: (outcomes[i], i in capture_ids, i in live_ids)
        for i, case in enumerate(CASES)
    }


@pytest.mark.parametrize("case", CASES)
def test_line_has_expected_decode_outcome(verdicts, case):
    _, outcome, decodes_live = CASES[case]
    assert verdicts[case] == (outcome, outcome == "kept", decodes_live)


def test_casts_fields_and_truncates_timestamps_to_milliseconds(spark):
    text = line(
        start_time="1741487400.1239",
        end_time="-0.0019",
        source_address=" é ",
        rate="1e3",
    )
    assert decode_records(create_lines_df(spark, [text])).first().asDict() == {
        "line_id": 0,
        "start_time": datetime(2025, 3, 9, 2, 30, 0, 123000),
        "protocol": "tcp",
        "source_address": " é ",
        "source_port": 1024,
        "destination_address": "192.168.100.3",
        "destination_port": 80,
        "packets": 6,
        "bytes": 540,
        "end_time": datetime(1969, 12, 31, 23, 59, 59, 999000),
        "duration": 16.0,
        "rate": 1000.0,
        "is_ddos": True,
    }


def test_is_ddos_only_when_label_is_exactly_one(spark):
    lines_df = create_lines_df(
        spark, [line(attack=label) for label in ("1", "0", "2", "", "1 ", "11")]
    )
    labels = [row.is_ddos for row in sorted(decode_records(lines_df).collect())]
    assert labels == [True, False, False, False, False, False]


def test_catalog_lines_are_parsed_or_rejected_with_reason(spark):
    lines = [
        '80,"TCP"," Web, old"',
        '+7,"",Echo',
        '9,udp,,"late"',
        '"port","protocol","description"',
        '"1-5","TCP","Range"',
        "",
        '10,"UDP","",,',
        "396",
    ]
    lines_df = create_lines_df(spark, lines, "line_no")
    entries = sorted(map(tuple, parse_catalog_entries(lines_df).collect()))
    assert entries == [(0, 80, "tcp", " Web"), (1, 7, "", "Echo"), (2, 9, "udp", "")]
    reasons = {
        row.line_no: row.reason for row in find_malformed_lines(lines_df).collect()
    }
    assert reasons == {3: "port", 4: "port", 5: "port", 6: "short", 7: "short"}
