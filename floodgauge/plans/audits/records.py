"""Duplicate and consistency checks. These run on all collector rows, including invalid ones."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, when

from floodgauge.functions.arithmetic import is_finite
from floodgauge.operators.reshape import inline_rows
from floodgauge.sources.collector import read_collector_rows

MAX_PORT = 65_535


def _has_total_mismatch(measure: str) -> Column:
    # Cast to decimal because the sum of two valid bigints can overflow.
    expected_total = col(f"source_{measure}").cast("decimal(20, 0)") + col(
        f"destination_{measure}"
    )
    return expected_total != col(measure)


def consistency_rules() -> dict[str, Column]:
    """Map each rule name to a predicate that is true for rows violating the rule."""
    port_in_range = [
        col(name).between(0, MAX_PORT) for name in ("source_port", "destination_port")
    ]
    return {
        "port_range": ~port_in_range[0] | ~port_in_range[1],
        "not_positive": (col("packets") <= 0) | (col("bytes") <= 0),
        "not_finite": ~is_finite(col("duration")) | ~is_finite(col("rate")),
        "negative_duration": col("duration") < 0,
        "end_before_start": col("end_time") < col("start_time"),
        "packet_sides": _has_total_mismatch("packets"),
        "byte_sides": _has_total_mismatch("bytes"),
        "label": isnull("attack") | ~col("attack").isin(0, 1),
    }


def count_violations(df: DataFrame) -> DataFrame:
    rule_aggs = [
        {
            "rule_name": name,
            "violations": count_if(is_violation),
            "first_record_id": F.min(when(is_violation, col("record_id"))),
        }
        for name, is_violation in consistency_rules().items()
    ]
    return df.agg(inline_rows(rule_aggs))


def find_duplicates(df: DataFrame) -> DataFrame:
    """Return one row per group of duplicates, comparing all columns except `record_id`."""
    row_count = count("*")
    grouped_df = df.groupBy([name for name in df.columns if name != "record_id"]).agg(
        F.min("record_id").alias("first_record_id"),
        F.max("record_id").alias("last_record_id"),
        row_count.alias("copies"),
        (col("bytes") * (row_count - 1)).alias("extra_bytes"),
    )
    duplicates = grouped_df.filter(col("copies") > 1)
    return duplicates.select(
        "first_record_id", "last_record_id", "copies", "extra_bytes"
    )


def record_consistency_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the collector rows that violate each consistency rule."""
    return count_violations(read_collector_rows(spark, input_dir))


def resent_record_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report duplicate records sent by the collector and the extra bytes they account for."""
    return find_duplicates(read_collector_rows(spark, input_dir))
