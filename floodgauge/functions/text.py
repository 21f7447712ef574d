"""String formatting for report labels and table cells."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    greatest,
    length,
    lit,
    nullif,
    rpad,
    substring,
    trim,
    upper,
    when,
)

from floodgauge.schema import DDOS, LEGIT


def traffic_type() -> Column:
    """Map `is_ddos` to its class label."""
    return when(col("is_ddos"), DDOS).otherwise(LEGIT).alias("traffic_type")


def service_name() -> Column:
    """Format the destination port and protocol as a service name, e.g. '80 - tcp'."""
    return concat_ws(" - ", "destination_port", "protocol")


def normalised_attack_subcategory() -> Column:
    """Trim and uppercase the collector's subcategory, defaulting to 'UNKNOWN'."""
    return coalesce(nullif(upper(trim("subcategory")), lit("")), lit("UNKNOWN"))


def format_rounded_percent(value: Column, decimals: int) -> Column:
    """Format a percentage rounded half up to exactly `decimals` places, e.g. '7.50%'."""
    return concat(value.cast(f"decimal(18, {decimals})").cast("string"), lit("%"))


def format_truncated_percent(value: Column, max_chars: int) -> Column:
    """Format a percentage in plain decimal notation, truncated to `max_chars` (at most 5)."""
    # Spark formats doubles below 0.001 in scientific notation.
    formatted = when((value > 0) & (value < 0.001), "0.000").otherwise(
        value.cast("string")
    )
    return concat(substring(formatted, 1, max_chars), lit("%"))


def pad_right(text: Column, width: int) -> Column:
    """Right-pad with spaces to `width` without truncating longer text."""
    return rpad(text, greatest(length(text), lit(width)), " ")
