"""Traffic aggregated by hour, class and protocol, with all subtotals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, isnotnull, lit, when

from floodgauge.functions.features import sum_measures
from floodgauge.functions.text import traffic_type
from floodgauge.functions.times import period_number, period_start
from floodgauge.operators.reshape import inline_rows
from floodgauge.schema import FLOW_KEY
from floodgauge.sources.collector import read_records

_SECONDS_PER_HOUR = 3600
_HOUR_TEXT_LENGTH = len("2025-01-31 18:00")


def roll_up(records: DataFrame) -> DataFrame:
    """Compute a cube of records, exact distinct flows and volume by hour, class and protocol.

    Records are pre-aggregated by flow, hour and class, then repartitioned by flow key so that
    per-flow subtotals need no further shuffle. Each flow has a single protocol, so flow counts
    are additive across protocols and that subtotal is computed last.
    """
    sum_exprs = [
        F.sum(name).alias(name) for name in ("records", "total_packets", "total_bytes")
    ]
    grouping_sets = [
        {"hour": hour, "is_ddos": is_ddos}
        for hour in (col("hour"), None)
        for is_ddos in (col("is_ddos"), None)
    ]
    flow_totals = (
        records.withColumn("hour", period_number(col("start_time"), _SECONDS_PER_HOUR))
        .groupBy(*FLOW_KEY, "hour", "is_ddos")
        .agg(count("*").alias("records"), *sum_measures("packets", "bytes"))
        .repartition(*FLOW_KEY)
        .select(
            *FLOW_KEY,
            inline_rows(grouping_sets),
            "records",
            "total_packets",
            "total_bytes"
        )
        .groupBy(*FLOW_KEY, "hour", "is_ddos")
        .agg(*sum_exprs)
    )
    cube = (
        flow_totals.groupBy("hour", "is_ddos", "protocol")
        .agg(count("*").alias("flows"), *sum_exprs)
        .withColumn("protocol", explode(array("protocol", lit(None))))
        .groupBy("hour", "is_ddos", "protocol")
        .agg(F.sum("flows").alias("flows"), *sum_exprs)
    )
    start_hour = (
        period_start(col("hour"), _SECONDS_PER_HOUR)
        .cast("string")
        .substr(1, _HOUR_TEXT_LENGTH)
    )
    return cube.select(
        start_hour.alias("start_hour"),
        when(isnotnull("is_ddos"), traffic_type()).alias("traffic_type"),
        "protocol",
        "records",
        "flows",
        "total_packets",
        "total_bytes",
    ).fillna("all")


def traffic_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate collector records by hour, class and protocol, with subtotals for drill-down."""
    return roll_up(read_records(spark, input_dir))
