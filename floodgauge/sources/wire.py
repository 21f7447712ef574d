"""Parse the sensor's line format: 37 quoted, `;`-delimited fields, in captures and the live feed.

Each line is either fully decoded or rejected; malformed input never raises an error. Labelled
records require valid timestamps and a label field; live records require neither.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    inline,
    isnotnull,
    lit,
    replace,
    split,
    struct,
    substring_index,
    when,
)

from floodgauge.functions.arithmetic import is_finite
from floodgauge.functions.conditions import all_of
from floodgauge.functions.parsing import (
    leading_field,
    parse_decimal,
    parse_integer,
    unquoted_field,
)
from floodgauge.functions.times import from_epoch_seconds, is_calendar_time
from floodgauge.schema import FLOW_KEY, MEASURES, PROTOCOLS

SEPARATOR = ";"


class Field(NamedTuple):
    position: int
    parse: Callable[[Column], Column] = lambda text: text
    is_valid: Callable[[Column], Column] = isnotnull


# Fields to extract, with their zero-based positions.
FIELDS = {
    "start_time": Field(0, parse_decimal, is_calendar_time),
    "protocol": Field(2, is_valid=lambda protocol: protocol.isin(*PROTOCOLS)),
    "source_address": Field(3),
    "source_port": Field(4, parse_integer),
    "destination_address": Field(6),
    "destination_port": Field(7, parse_integer),
    "packets": Field(8, parse_integer),
    "bytes": Field(9, parse_integer),
    "end_time": Field(12, parse_decimal, is_calendar_time),
    "duration": Field(14, parse_decimal, is_finite),
    "rate": Field(30, parse_decimal, is_finite),
    "is_ddos": Field(34, lambda remainder: leading_field(remainder, SEPARATOR) == "1"),
}
RECORD_FIELDS = tuple(FIELDS)
LIVE_FIELDS = (*FLOW_KEY, *MEASURES, "rate")
_HEADER_START = "stime"


def _parse(lines: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Add the given fields as columns. Malformed values are null; times are epoch seconds."""
    tokens = split("line", SEPARATOR, FIELDS["is_ddos"].position + 1)
    raw_columns = {
        f"{name}_text": unquoted_field("pieces", FIELDS[name].position)
        for name in field_names
    }
    parsed_columns = [
        FIELDS[name].parse(col(f"{name}_text")).alias(name) for name in field_names
    ]
    # The generator blocks predicate pushdown, so each line is split once, not once per predicate.
    raw_df = lines.withColumn("pieces", tokens).withColumns(raw_columns)
    return raw_df.select(*lines.columns, inline(array(struct(*parsed_columns))))


def _all_valid(*field_names: str) -> Column:
    checks = (FIELDS[name].is_valid(col(name)) for name in field_names)
    return all_of(checks).eqNullSafe(True)


def _to_timestamps(*field_names: str) -> dict[str, Column]:
    return {name: from_epoch_seconds(col(name)) for name in field_names}


def decode_records(lines: DataFrame) -> DataFrame:
    """Replace the `line` column with labelled record fields, dropping invalid lines."""
    return (
        _parse(lines, RECORD_FIELDS)
        .filter(_all_valid(*RECORD_FIELDS))
        .withColumns(_to_timestamps("start_time", "end_time"))
        .drop("line")
    )


def with_outcome(lines: DataFrame) -> DataFrame:
    """Add an `outcome` column: 'kept', or the first reason `decode_records` rejects the line."""
    first_field = replace(substring_index("line", SEPARATOR, 1), lit('"'))
    outcome = (
        when(col("line").rlike(rf'^["{SEPARATOR}]*+\z'), "blank")
        .when(first_field == _HEADER_START, "header")
        .when(~_all_valid("is_ddos"), "short")
    )
    for name in RECORD_FIELDS:
        outcome = outcome.when(~_all_valid(name), name)
    outcome = outcome.otherwise("kept").alias("outcome")
    return _parse(lines, RECORD_FIELDS).select(*lines.columns, outcome)


def decode_live_records(lines: DataFrame) -> DataFrame:
    """Replace the `line` column with unlabelled record fields, dropping invalid lines."""
    return _parse(lines, LIVE_FIELDS).filter(_all_valid(*LIVE_FIELDS)).drop("line")


def inspect_live_lines(lines: DataFrame) -> DataFrame:
    """Add the live fields, `is_decoded` and `end_time` (if valid) without dropping any lines."""
    parsed_df = _parse(lines, (*LIVE_FIELDS, "end_time"))
    return parsed_df.withColumns(
        _to_timestamps("end_time") | {"is_decoded": _all_valid(*LIVE_FIELDS)}
    )
