"""Global traffic aggregates. Each takes a single pass and shuffles one row per task."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, format_string, when

from floodgauge.functions.arithmetic import percent
from floodgauge.functions.features import has_positive_duration
from floodgauge.functions.text import format_rounded_percent
from floodgauge.functions.times import seconds_between
from floodgauge.operators.reshape import inline_rows, alias_columns
from floodgauge.schema import DDOS, LEGIT, PROTOCOLS
from floodgauge.sources.captures import read_captures
from floodgauge.sources.collector import is_attack, is_usable, read_collector_rows
from floodgauge.sources.versioned import publish
from floodgauge.sources.workspace import materialize_summary


def aggregate_traffic_stats(records: DataFrame) -> DataFrame:
    """Compute one row of statistics for the three reports below. Spark prunes unused aggregates."""
    is_ddos = col("is_ddos")
    agg_exprs = {"all": count("*"), "ddos": count_if(is_ddos)}
    agg_exprs |= {
        name: count_if(is_ddos & (col("protocol") == name)) for name in PROTOCOLS
    }
    if "start_time" in records.columns:
        attack_start = when(is_ddos, col("start_time"))
        agg_exprs |= {
            "first_start": F.min(attack_start),
            "last_start": F.max(attack_start),
        }
    return records.agg(*alias_columns(agg_exprs))


def compute_class_shares(stats: DataFrame) -> DataFrame:
    """Return the record count, percentage and chart label for each traffic class.

    `stats` is the output of `aggregate_traffic_stats`. The result is empty if there are no records.
    """
    class_rows = [
        {"traffic_type": DDOS, "records": col("ddos")},
        {"traffic_type": LEGIT, "records": col("all") - col("ddos")},
    ]
    share = percent("records", "all")
    label = format_string(
        "%s traffic (%s)", "traffic_type", format_rounded_percent(share, 4)
    )
    return (
        stats.filter(col("all") > 0)
        .select("all", inline_rows(class_rows))
        .select("traffic_type", "records", share.alias("percent"), label.alias("label"))
    )


def compute_protocol_shares(stats: DataFrame) -> DataFrame:
    """Return each protocol's DDoS record count and its percentage of DDoS and of all records.

    `stats` is the output of `aggregate_traffic_stats`.
    """
    protocol_rows = [
        {"protocol": name.upper(), "records": col(name)} for name in PROTOCOLS
    ]
    percent_of_ddos = percent("records", "ddos")
    return (
        stats.filter(col("ddos") > 0)
        .select("all", "ddos", inline_rows(protocol_rows))
        .select(
            "protocol",
            "records",
            percent_of_ddos.alias("percent_of_ddos"),
            percent("records", "all").alias("percent_of_all"),
            format_string(
                "%s: (%s)", "protocol", format_rounded_percent(percent_of_ddos, 2)
            ).alias("label"),
        )
    )


def compute_attack_period(stats: DataFrame) -> DataFrame:
    """Return the earliest and latest DDoS record start times and the seconds between them.

    `stats` is the output of `aggregate_traffic_stats`.
    """
    first = col("first_start")
    last = col("last_start")
    return stats.select(first, last, seconds_between(first, last).alias("span_seconds"))


def count_usable(raw_records: DataFrame) -> DataFrame:
    flagged = raw_records.select(
        is_usable().alias("usable"), is_attack().alias("is_ddos"), "duration"
    )
    usable = col("usable")
    is_ddos = col("is_ddos")
    conditions = {
        "records": usable,
        "ddos_records": usable & is_ddos,
        "legit_records": usable & ~is_ddos,
        "ddos_timed": usable & is_ddos & has_positive_duration(),
        "legit_timed": usable & ~is_ddos & has_positive_duration(),
        "unusable": ~usable,
    }
    return flagged.agg(
        *(count_if(condition).alias(name) for name, condition in conditions.items())
    )


def traffic_share_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the counts, shares and chart labels of DDoS and legitimate capture records."""
    shares = compute_class_shares(
        aggregate_traffic_stats(read_captures(spark, input_dir))
    )
    return publish(shares, "traffic_share", output_dir)


def attack_protocol_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the shares and chart labels of TCP and UDP among the DDoS capture records."""
    shares = compute_protocol_shares(
        aggregate_traffic_stats(read_captures(spark, input_dir))
    )
    return publish(shares, "attack_protocols", output_dir)


def attack_time_span(spark: SparkSession, input_dir: str) -> DataFrame:
    """Print the start times of the first and last DDoS records in the captures."""
    period = materialize_summary(
        compute_attack_period(aggregate_traffic_stats(read_captures(spark, input_dir)))
    )
    first_start, last_start, _ = period.first()
    print(
        f"First attack record began: {first_start}\nLast attack record began:  {last_start}"
    )
    return period


def class_duration_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the collector's rows by usability, traffic class and positive duration."""
    return count_usable(read_collector_rows(spark, input_dir))
