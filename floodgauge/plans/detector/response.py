"""Build and backtest source blocklists, and measure attack detection delay."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, lit, when

from floodgauge.functions.arithmetic import sum_if
from floodgauge.functions.times import seconds_between
from floodgauge.operators.joins import join_by_size
from floodgauge.plans.attacks.episodes import (
    EPISODE_KEY,
    EPISODE_GAP_SECONDS,
    PERIOD_KEY,
    summarise_periods,
    with_episode_start,
    with_period,
)
from floodgauge.plans.detector.scoring import load_scored_records, with_verdicts
from floodgauge.sources.captures import read_captures
from floodgauge.sources.collector import read_records
from floodgauge.sources.versioned import publish, read_published

MIN_FLAGGED_RECORDS = 10


def build_blocklist(
    scored: DataFrame, min_flagged: int = MIN_FLAGGED_RECORDS
) -> DataFrame:
    """Return sources with at least `min_flagged` records flagged and a flag rate above 50%.

    Labels don't affect selection; they are only used for `legit_bytes`, the cost of blocking.
    """
    flagged_start = when(col("flagged"), col("start_time"))
    per_target = scored.groupBy("source_address", "destination_address").agg(
        count("*").alias("records"),
        count_if("flagged").alias("flagged_records"),
        F.min(flagged_start).alias("first_flagged"),
        F.max(flagged_start).alias("last_flagged"),
        sum_if(~col("is_ddos"), col("bytes")).alias("legit_bytes"),
    )
    flagged_count = col("flagged_records")
    sources = per_target.groupBy("source_address").agg(
        F.sum("records").alias("records"),
        F.sum(flagged_count).alias("flagged_records"),
        count("first_flagged").alias("targets"),
        F.min("first_flagged").alias("first_flagged"),
        F.max("last_flagged").alias("last_flagged"),
        F.sum("legit_bytes").alias("legit_bytes"),
    )
    return sources.filter(
        (flagged_count >= min_flagged) & (2 * flagged_count > col("records"))
    )


def apply_blocklist(records: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Count total records and those the blocklist would block, per destination host and class.

    Records are pre-aggregated by host and source, so the join processes each pair only once.
    """
    pair_counts = records.groupBy("destination_address", "source_address").agg(
        count_if("is_ddos").alias("ddos"), count_if(~col("is_ddos")).alias("legit")
    )
    blocked_sources = blocklist.select("source_address", lit(True).alias("listed"))
    ddos = col("ddos")
    legit = col("legit")
    is_blocked = isnotnull("listed")
    per_host = pair_counts.join(blocked_sources, "source_address", "left").groupBy(
        "destination_address"
    )
    return per_host.agg(
        F.sum(ddos).alias("ddos_records"),
        sum_if(is_blocked, ddos).alias("ddos_blocked"),
        F.sum(legit).alias("legit_records"),
        sum_if(is_blocked, legit).alias("legit_blocked"),
        count_if(~is_blocked & (ddos > 0)).alias("unlisted_attackers"),
    )


def measure_detection_delays(
    records: DataFrame, gap_seconds: int = EPISODE_GAP_SECONDS
) -> DataFrame:
    """Compute the elapsed time and bytes sent before each attack episode's first flagged record."""
    records = with_period(records, gap_seconds)
    periods = summarise_periods(
        with_verdicts(records).filter("is_ddos"),
        count_if("flagged").alias("flagged_records"),
        F.min(when(col("flagged"), col("start_time"))).alias("first_flagged"),
    )
    episode_window = Window.partitionBy(*EPISODE_KEY)
    detections = with_episode_start(periods, gap_seconds).select(
        *PERIOD_KEY,
        "episode_start",
        F.sum("flagged_records").over(episode_window).alias("flagged_records"),
        F.min("first_flagged").over(episode_window).alias("first_flagged"),
    )
    first_flagged = col("first_flagged")
    is_undetected = first_flagged.isNull() | (col("start_time") < first_flagged)
    return (
        join_by_size(records.filter("is_ddos"), detections, PERIOD_KEY)
        .groupBy(*EPISODE_KEY)
        .agg(
            count("*").alias("records"),
            F.max("flagged_records").alias("flagged_records"),
            seconds_between(col("episode_start"), F.max(first_flagged)).alias(
                "delay_seconds"
            ),
            sum_if(is_undetected, col("bytes")).alias("bytes_before"),
        )
    )


def source_blocklist(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    parameters_dir: str | None = None,
    min_flagged: int = MIN_FLAGGED_RECORDS,
) -> DataFrame:
    """Publish the source blocklist with each entry's blocking cost, replacing the previous list."""
    sources = build_blocklist(
        load_scored_records(spark, input_dir, parameters_dir), min_flagged
    )
    return publish(sources, "source_blocklist", output_dir)


def blocklist_backtest(
    spark: SparkSession, input_dir: str, blocklist_dir: str | None = None
) -> DataFrame:
    """Count the DDoS and legitimate capture records that the stored blocklist would block.

    If `blocklist_dir` is omitted, first build a blocklist from `input_dir`'s collector records.
    """
    if blocklist_dir:
        blocklist = read_published(spark, blocklist_dir)
    else:
        blocklist = source_blocklist(spark, input_dir)
    return apply_blocklist(read_captures(spark, input_dir), blocklist)


def detection_delay(
    spark: SparkSession, input_dir: str, gap_seconds: int = EPISODE_GAP_SECONDS
) -> DataFrame:
    """Return the detection delay for each attack episode, or a null delay if it was missed."""
    return measure_detection_delays(read_records(spark, input_dir), gap_seconds)
