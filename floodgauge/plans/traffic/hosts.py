"""Bytes received per destination host. DDoS and total bytes are computed in one aggregation."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import bool_or, col, desc, row_number, when

from floodgauge.functions.arithmetic import kilobytes, percent, sum_if, sum_as_double
from floodgauge.sources.captures import read_captures
from floodgauge.sources.collector import read_records
from floodgauge.sources.versioned import publish

CHARTED_HOSTS = 5


def sum_bytes_per_host(records: DataFrame) -> DataFrame:
    is_ddos = col("is_ddos")
    bytes_received = col("bytes")
    host_totals = records.groupBy("destination_address").agg(
        bool_or(is_ddos).alias("is_attacked"),
        sum_if(is_ddos, bytes_received).alias("ddos_bytes"),
        sum_if(~is_ddos, bytes_received).alias("legit_bytes"),
        kilobytes(sum_as_double(when(is_ddos, bytes_received).otherwise(0))).alias(
            "ddos_kb"
        ),
        kilobytes(sum_as_double(bytes_received)).alias("total_kb"),
    )
    return host_totals.withColumn("ddos_percent", percent("ddos_kb", "total_kb"))


def most_attacked_hosts(records: DataFrame, hosts: int = CHARTED_HOSTS) -> DataFrame:
    """Return the top hosts by DDoS bytes, with `chart_order` assigned in address order."""
    top_hosts = (
        sum_bytes_per_host(records)
        .filter("is_attacked")
        .orderBy(desc("ddos_kb"), "destination_address")
        .limit(hosts)
    )
    chart_order = (
        row_number().over(Window.orderBy("destination_address")).alias("chart_order")
    )
    return top_hosts.select("destination_address", chart_order, "total_kb", "ddos_kb")


def unpivot_for_bar_chart(hosts: DataFrame) -> DataFrame:
    """Unpivot host totals to one row per bar, with `measure` ('Total' or 'DDoS') and `kb`."""
    renamed = hosts.withColumnsRenamed({"total_kb": "Total", "ddos_kb": "DDoS"})
    return renamed.unpivot(
        ["destination_address", "chart_order"], ["Total", "DDoS"], "measure", "kb"
    )


def attacked_hosts_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    hosts: int = CHARTED_HOSTS,
) -> DataFrame:
    """Write the top hosts by DDoS bytes in the captures (five by default), with their totals."""
    top_hosts = most_attacked_hosts(read_captures(spark, input_dir), hosts)
    return publish(top_hosts, "attacked_hosts", output_dir)


def attacked_hosts_chart(
    spark: SparkSession, input_dir: str, hosts: int = CHARTED_HOSTS
) -> DataFrame:
    """Return bar chart data comparing total and DDoS traffic for the most attacked hosts."""
    return unpivot_for_bar_chart(
        most_attacked_hosts(read_captures(spark, input_dir), hosts)
    )


def host_traffic_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sum the bytes received per host and traffic class in the collector's records."""
    return sum_bytes_per_host(read_records(spark, input_dir)).drop("is_attacked")
