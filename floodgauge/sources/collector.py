"""Readers for the collector's flow records table, which is typed and labelled but not cleaned."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from floodgauge.functions.arithmetic import is_finite
from floodgauge.functions.conditions import all_of
from floodgauge.schema import FLOW_KEY, PROTOCOLS

COLLECTOR_TABLE = "flow_records.parquet"
_CORE_COLUMNS = (
    *FLOW_KEY,
    "start_time",
    "end_time",
    "packets",
    "bytes",
    "duration",
    "rate",
)


def is_usable() -> Column:
    """Check that a row is TCP or UDP with non-null, finite core values. Never evaluates to null."""
    checks = [
        *map(isnotnull, _CORE_COLUMNS),
        col("protocol").isin(*PROTOCOLS),
        is_finite(col("duration")),
        is_finite(col("rate")),
    ]
    return all_of(checks)


def is_attack() -> Column:
    """Check for the DDoS label, 1. Any other label, including null, is treated as legitimate."""
    return col("attack").eqNullSafe(1)


def read_collector_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the raw collector table without filtering."""
    return spark.read.parquet(f"{input_dir}/{COLLECTOR_TABLE}")


def read_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the usable rows, adding `is_ddos` to match the record columns of decoded captures."""
    usable_records = read_collector_rows(spark, input_dir).filter(is_usable())
    return usable_records.withColumn("is_ddos", is_attack())


def read_attacks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the usable rows labelled as DDoS."""
    return read_records(spark, input_dir).filter("is_ddos")
