"""Per-host traffic sources: source entropy and top attackers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, least, log2

from floodgauge.functions.arithmetic import percent
from floodgauge.functions.times import period_number, period_start
from floodgauge.operators.ordering import top_n_per_group
from floodgauge.sources.collector import read_attacks, read_records

WINDOW_SECONDS = 300
TOP_SOURCES = 3


def compute_source_entropy(
    records: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Compute the source count, top source share and source entropy per host and time window.

    With c records per source and n in total, entropy is (n log n - sum(c log c)) / n. This form
    needs only sums, which avoids joining window totals back to the per-source counts.
    """
    window = period_number(col("start_time"), window_seconds).alias("window")
    source_counts = records.groupBy(
        "destination_address", window, "source_address"
    ).count()
    count = col("count")
    total = F.sum("count")
    num_sources = F.count("*")
    entropy = (total * log2(total) - F.sum(count * log2(count))) / total
    window_start = period_start(col("window"), window_seconds).alias("window_start")
    return source_counts.groupBy("destination_address", window_start).agg(
        total.alias("records"),
        num_sources.alias("sources"),
        (F.max(count) / total).alias("top_share"),
        least(entropy, log2(num_sources)).alias("entropy_bits"),
    )


def get_top_sources(attacks: DataFrame, top_n: int = TOP_SOURCES) -> DataFrame:
    host_col = "destination_address"
    source_totals = attacks.groupBy(host_col, "source_address").agg(
        F.count("*").alias("records"), F.sum("bytes").alias("ddos_bytes")
    )
    host_totals = attacks.groupBy(host_col).agg(F.sum("bytes").alias("target_bytes"))
    top_sources = top_n_per_group(
        source_totals, [host_col], [desc("ddos_bytes"), "source_address"], top_n
    )
    return top_sources.join(host_totals, host_col).select(
        host_col,
        "place",
        "source_address",
        "records",
        "ddos_bytes",
        percent("ddos_bytes", "target_bytes").alias("percent_of_target"),
    )


def target_source_spread(
    spark: SparkSession, input_dir: str, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Measure each host's source diversity in tumbling windows (five minutes by default)."""
    return compute_source_entropy(read_records(spark, input_dir), window_seconds)


def top_sources_per_target(
    spark: SparkSession, input_dir: str, sources: int = TOP_SOURCES
) -> DataFrame:
    """List each attacked host's top sources by DDoS bytes (three by default)."""
    return get_top_sources(read_attacks(spark, input_dir), sources)
