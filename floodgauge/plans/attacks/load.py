"""Per-host load over time: peak concurrency and traffic surges."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, min_by, struct, zeroifnull

from floodgauge.functions.arithmetic import sum_if
from floodgauge.functions.features import sum_measures
from floodgauge.functions.times import period_number, period_start
from floodgauge.operators.ordering import running_sum, exclusive_running_sum
from floodgauge.operators.reshape import inline_rows
from floodgauge.sources.collector import read_records

BASELINE_MINUTES = 30
SURGE_FACTOR = 5
MIN_SURGE_RECORDS = 10

# At microsecond precision, a host has at most ten million distinct timestamps per bucket.
_BUCKET_SECONDS = 10


def find_peak_concurrency(records: DataFrame) -> DataFrame:
    """Return each host's peak number of open records and the earliest time it was reached.

    A record is open during [start_time, end_time). Start and end events are netted per timestamp
    and accumulated within short time buckets, so the per-host window only processes each
    bucket's local peak and net change.
    """
    host_col = "destination_address"
    events = [{"at": col("start_time"), "step": 1}, {"at": col("end_time"), "step": -1}]
    deltas = (
        records.filter(col("end_time") > col("start_time"))
        .select(host_col, "is_ddos", inline_rows(events))
        .groupBy(host_col, "at")
        .agg(
            F.sum("step").alias("all"),
            sum_if(col("is_ddos"), col("step")).alias("ddos"),
        )
        .withColumn("stretch", period_number(col("at"), _BUCKET_SECONDS))
    )
    bucket_window = Window.partitionBy(host_col, "stretch").orderBy("at")
    host_window = Window.partitionBy(host_col).orderBy("stretch")
    peak = min_by(struct("open", "at", "ddos_open"), struct(-col("open"), "at"))
    bucket_peaks = (
        deltas.withColumn("open", running_sum("all", bucket_window))
        .withColumn("ddos_open", running_sum("ddos", bucket_window))
        .groupBy(host_col, "stretch")
        .agg(F.sum("all").alias("all"), F.sum("ddos").alias("ddos"), peak.alias("peak"))
        .select(
            host_col,
            (col("peak.open") + exclusive_running_sum("all", host_window)).alias(
                "open"
            ),
            "peak.at",
            (col("peak.ddos_open") + exclusive_running_sum("ddos", host_window)).alias(
                "ddos_open"
            ),
        )
    )
    host_peaks = (
        bucket_peaks.groupBy(host_col)
        .agg(peak.alias("peak"))
        .select(host_col, "peak.*")
    )
    return host_peaks.withColumnsRenamed({"open": "peak_open", "at": "peak_at"})


def find_surges(records: DataFrame) -> DataFrame:
    """Flag surges by comparing each host's active minutes with its trailing 30-minute mean."""
    minute = period_number(col("start_time"), 60).alias("minute")
    minute_stats = records.groupBy("destination_address", minute).agg(
        F.count("*").alias("records"),
        count_if("is_ddos").alias("ddos_records"),
        *sum_measures("bytes")
    )
    host_window = Window.partitionBy("destination_address").orderBy("minute")
    trailing_count = zeroifnull(
        F.sum("records").over(host_window.rangeBetween(-BASELINE_MINUTES, -1))
    )
    count = col("records")
    is_surge = (count >= MIN_SURGE_RECORDS) & (
        count * BASELINE_MINUTES > SURGE_FACTOR * trailing_count
    )
    return minute_stats.select(
        "destination_address",
        period_start(col("minute"), 60).alias("minute_start"),
        "records",
        "ddos_records",
        "total_bytes",
        (trailing_count / BASELINE_MINUTES).alias("baseline"),
        is_surge.alias("is_surge"),
    )


def peak_open_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find each host's peak number of concurrent inbound records and when it occurred."""
    return find_peak_concurrency(read_records(spark, input_dir))


def traffic_surges(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each host's traffic per minute, flagging surges above its rolling baseline."""
    return find_surges(read_records(spark, input_dir))
