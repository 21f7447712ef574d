"""A small synthetic edge-case dataset: its malformed lines and unusual values are deliberate.

The data is skewed: one flow holds a third of the rows. Values come from short lists, so ties and
boundary values are common, and durations are binary fractions, so their sums don't depend on order.
"""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.support.building import timestamp_at, line, make_record, write_table

HOSTS = (
    "192.168.100.3",
    "192.168.100.7",
    "10.0.0.21",
    "10.0.0.3",
    "",
    " 10.0.0.3 ",
    "fe80::é",
)
SOURCES = (*(f"203.0.113.{index}" for index in range(8)), "", "10.0.0.21")

# Around both daylight saving time transitions (gap and overlap), and just before the Unix epoch.
_BASE_TIMESTAMPS = (
    timestamp_at(-600),
    datetime(2025, 11, 2, 4, 20),
    datetime(1969, 12, 31, 23, 50),
)

_LINE_FAULTS = (
    {"protocol": "TCP"},
    {"protocol": "arp", "source_port": ""},
    {"source_port": "0x0303"},
    {"destination_port": " 80"},
    {"packets": "+2"},
    {"packets": "4k"},
    {"bytes": str(2**63)},
    {"start_time": "--:--"},
    {"end_time": "1e300"},
    {"end_time": "4102444800"},
    {"duration": " .5 "},
    {"duration": "12d"},
    {"rate": "nan"},
    {"rate": "2.5e-1"},
    {"source_address": "a;b"},
    {"attack": ""},
    {"attack": "", "category": "", "subcategory": ""},
)
_MALFORMED_LINES = (
    "",
    '"";;',
    '"stime";"flgs";"proto"',
    '"1";"e";"tcp"',
    line().replace('"', ""),
)
_ROW_FAULTS = (
    *({name: None} for name in make_record()),
    {"protocol": "udp "},
    {"duration": math.nan},
    {"duration": -math.inf},
    {"rate": math.inf},
    {"source_packets": 2**63 - 1, "destination_packets": 1},
    {"source_bytes": 1, "destination_bytes": 1},
    {"source_bytes": 1},
)

PORT_LINES = (
    '"port","protocol","description"',
    '80,"TCP","Web"',
    '80,"UDP"," Web ""next"" 監視 📡, second edition"',
    '80,"Tcp","Web"',
    '53,"UDP","Names"',
    '53,"TCP","Names"',
    '53,"udp","",,"late"',
    '+22,"TCP","A description too long for its cell"',
    '-1," UDP","Nowhere"',
    '70000,"","No protocol"',
    '"136-145","TCP","Range"',
    '" 443","TCP","Padded"',
    '443,"TCP",""',
    "8080",
    "",
)


def _generate_flow_records(
    rng: random.Random, count: int, base_times=_BASE_TIMESTAMPS
) -> list[dict]:
    rows = []
    for _ in range(count):
        offset = rng.choice((0, 1, 59, 60, 300, 600, 900.000001, 1800, 1860, 3600))
        start = rng.choice(base_times) + timedelta(
            seconds=offset + rng.choice((0, 0, 0, 0.25, 10))
        )
        duration = rng.choice(
            (0.0, 0.0, -2.0, 0.25, 1.0, 10.0, 16.0, 20.0, 24.0, 32.0, 60.0)
        )
        attack = rng.choice((1, 1, 1, 1, 1, 0, 0, 2, None))
        scale = (
            1 if (attack == 1) == (rng.random() < 0.9) else rng.choice((3, 40, 10**8))
        )
        flow_key = {
            "protocol": rng.choice(("tcp", "udp")),
            "source_address": rng.choice(SOURCES),
            "source_port": rng.choice((-3, 1025, 1026)),
            "destination_address": rng.choice(HOSTS),
            "destination_port": rng.choice((80, 80, 80, 80, 53, 22, 443, -1, 70000)),
        }
        rows.append(
            make_record(
                start_time=start,
                end_time=start + timedelta(seconds=duration),
                packets=rng.randrange(12) * scale,
                bytes=rng.randrange(-1, 16) * 60 * scale,
                duration=duration,
                rate=rng.randrange(40) / 64 * scale,
                attack=attack,
                subcategory=rng.choice(("TCP", "udp", " HTTP ", "Normal", " ", None)),
                **(flow_key if rng.random() < 2 / 3 else {}),
            )
        )
    return rows


def _lines(rng: random.Random, rows: list[dict]) -> list[str]:
    lines = [line(**row) for row in rows]
    faulty_lines = [*(line(**fault) for fault in _LINE_FAULTS), *_MALFORMED_LINES]
    for index, text in zip(
        rng.sample(range(len(lines)), len(faulty_lines)), faulty_lines, strict=True
    ):
        lines[index] = text
    return lines


def generate_live_rows(rng: random.Random) -> list[tuple]:
    """Generate out-of-order live feed rows with duplicates, including one repeated many times."""
    records = _generate_flow_records(rng, 400, _BASE_TIMESTAMPS[:2])
    delays = (0, 0.5, 0.5, 60, 300, 300.000001, -5)
    rows = [
        (7 * index - 200, row["end_time"] + timedelta(seconds=rng.choice(delays)), text)
        for index, (row, text) in enumerate(
            zip(records, _lines(rng, records), strict=True)
        )
    ]
    rows += rng.sample(rows, 20) + [rows[0]] * 60
    return rng.sample(rows, len(rows))


def write_edge_case_tables(base_dir: Path) -> str:
    rng = random.Random(7)
    records = (
        _generate_flow_records(rng, 500)
        + [make_record(**fault) for fault in _ROW_FAULTS] * 2
    )
    records += [records[0]] * 60
    rng.shuffle(records)
    file_names = ("tcp.csv", "udp.csv", "odd name+1.csv")
    tables = {
        "capture_lines": [
            (1000 * index - 5000, rng.choice(file_names), text)
            for index, text in enumerate(_lines(rng, _generate_flow_records(rng, 500)))
        ],
        "flow_records": [
            row | {"record_id": 3 * index - 9} for index, row in enumerate(records)
        ],
        "live_lines": generate_live_rows(rng),
        "port_lines": list(enumerate(PORT_LINES, 1)),
    }
    for table_name, rows in tables.items():
        write_table(base_dir, table_name, rows, files=3)
    return str(base_dir)
