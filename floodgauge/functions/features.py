"""Derived features for records and flows."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from floodgauge.functions.arithmetic import per_second


def has_positive_duration() -> Column:
    """Return whether a record has a positive duration, which is required to compute a rate."""
    return col("duration") > 0


def measured_byte_rate() -> dict[str, Column]:
    """Return a record's byte rate for use in statistics; null unless the duration is positive."""
    return {"byte_rate": when(has_positive_duration(), col("bytes") / col("duration"))}


def sum_measures(*measures: str) -> list[Column]:
    """Return a sum aggregate for each measure, aliased as `total_<measure>`."""
    return [F.sum(measure).alias(f"total_{measure}") for measure in measures]


def flow_variables() -> dict[str, Column]:
    """Compute a flow's packet rate and byte rate from its `total_` columns."""
    return {
        "flow_rate": per_second(col("total_packets"), col("total_duration")),
        "flow_byte_rate": per_second(col("total_bytes"), col("total_duration")),
    }


def derived_features() -> dict[str, Column]:
    """Return the detector's three derived rates. Each is 0 unless its duration is positive."""
    return {"byte_rate": per_second(col("bytes"), col("duration"))} | flow_variables()
