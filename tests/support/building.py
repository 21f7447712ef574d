"""Helpers for building test input directories. All traffic, addresses and names are synthetic."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

EPOCH = datetime(1970, 1, 1)
START_TIME = datetime(2025, 3, 9, 2, 0)

_FIELD_POSITIONS = {
    "start_time": 0,
    "protocol": 2,
    "source_address": 3,
    "source_port": 4,
    "destination_address": 6,
    "destination_port": 7,
    "packets": 8,
    "bytes": 9,
    "end_time": 12,
    "sensor_seq": 13,
    "duration": 14,
    "source_bytes": 28,
    "destination_bytes": 29,
    "rate": 30,
    "attack": 34,
    "category": 35,
    "subcategory": 36,
}

_TIME = pa.timestamp("us")
_TEXT = pa.string()
_WHOLE = pa.int64()
_DIRECTIONAL_COLUMNS = (
    "source_packets",
    "destination_packets",
    "source_bytes",
    "destination_bytes",
)
SCHEMAS = {
    "capture_lines": pa.schema({"line_id": _WHOLE, "file_name": _TEXT, "line": _TEXT}),
    "live_lines": pa.schema({"line_id": _WHOLE, "received_at": _TIME, "line": _TEXT}),
    "port_lines": pa.schema({"line_no": _WHOLE, "line": _TEXT}),
    "flow_records": pa.schema(
        dict.fromkeys(
            ("record_id", "source_port", "destination_port", "packets", "bytes"), _WHOLE
        )
        | dict.fromkeys(_DIRECTIONAL_COLUMNS, _WHOLE)
        | dict.fromkeys(("start_time", "end_time"), _TIME)
        | dict.fromkeys(
            ("protocol", "source_address", "destination_address", "subcategory"), _TEXT
        )
        | {"duration": pa.float64(), "rate": pa.float64(), "attack": pa.int32()}
    ),
}


def timestamp_at(seconds: float) -> datetime:
    return START_TIME + timedelta(seconds=seconds)


def make_record(**overrides) -> dict:
    """Build a typical DDoS record with optional field overrides."""
    return {
        "start_time": START_TIME,
        "end_time": timestamp_at(16),
        "protocol": "tcp",
        "source_address": "203.0.113.1",
        "source_port": 1024,
        "destination_address": "192.168.100.3",
        "destination_port": 80,
        "packets": 6,
        "bytes": 540,
        "duration": 16.0,
        "rate": 0.25,
        "attack": 1,
        "category": "DDoS",
        "subcategory": "TCP",
    } | overrides


def line(**overrides) -> str:
    """Serialize `make_record(**overrides)` in the sensor's line format."""
    fields = [""] * 37
    for name, value in make_record(**overrides).items():
        if isinstance(value, datetime):
            fields[_FIELD_POSITIONS[name]] = f"{(value - EPOCH).total_seconds():.6f}"
        elif value is not None:
            fields[_FIELD_POSITIONS[name]] = value
    return ";".join(f'"{field}"' for field in fields)


def write_table(
    base_dir: Path, name: str, rows: Sequence, files: int = 1, prefix="part"
) -> None:
    """Write rows (tuples or dicts) to `files` Parquet files in consecutive chunks."""
    schema = SCHEMAS[name]
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    table_dir = base_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    for index in range(files):
        chunk = row_dicts[
            len(row_dicts) * index // files : len(row_dicts) * (index + 1) // files
        ]
        path = table_dir / f"{prefix}{index}.parquet"
        pq.write_table(pa.Table.from_pylist(chunk, schema), path)


def write_tables(
    base_dir: Path,
    captures: Sequence[str | tuple[str, str]] = (),
    records: Sequence[dict] = (),
    live: Sequence[tuple] = (),
    ports: Sequence[str] = (),
    files: int = 1,
) -> str:
    """Write all four input tables. Each capture is either a line or a (file name, line) tuple."""
    capture_rows = [
        entry if isinstance(entry, tuple) else ("flood.csv", entry)
        for entry in captures
    ]
    tables = {
        "capture_lines": [
            (line_id, *entry) for line_id, entry in enumerate(capture_rows, 1)
        ],
        "flow_records": [
            {"record_id": record_id} | row for record_id, row in enumerate(records, 1)
        ],
        "live_lines": live,
        "port_lines": list(enumerate(ports, 1)),
    }
    for table_name, rows in tables.items():
        write_table(base_dir, table_name, rows, files)
    return str(base_dir)
