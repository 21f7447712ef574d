"""Sessionize each host's attack records into episodes, splitting on gaps over five minutes."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, when

from floodgauge.functions.features import sum_measures
from floodgauge.functions.times import period_number, seconds_between
from floodgauge.operators.joins import join_by_size
from floodgauge.sources.collector import read_attacks

EPISODE_GAP_SECONDS = 300
PERIOD_KEY = ("destination_address", "period")
EPISODE_KEY = ("destination_address", "episode_start")


def with_period(attacks: DataFrame, gap_seconds: int) -> DataFrame:
    """Add `period`, a time bucket of `gap_seconds`, so a host has at most one episode per bucket."""
    return attacks.withColumn("period", period_number(col("start_time"), gap_seconds))


def with_episode_start(periods: DataFrame, gap_seconds: int) -> DataFrame:
    """Add `episode_start` by sessionizing each host's periods on `first_start` and `last_start`.

    The window processes one row per period, regardless of the host's record count.
    """
    host_window = Window.partitionBy("destination_address").orderBy("period")
    gap = seconds_between(lag("last_start").over(host_window), col("first_start"))
    new_episode_start = when(gap.isNull() | (gap > gap_seconds), col("first_start"))
    marked_periods = periods.withColumn("episode_start", new_episode_start)
    return marked_periods.withColumn(
        "episode_start", F.max("episode_start").over(host_window)
    )


def summarise_periods(attacks: DataFrame, *aggregates: Column) -> DataFrame:
    return attacks.groupBy(*PERIOD_KEY).agg(
        F.min("start_time").alias("first_start"),
        F.max("start_time").alias("last_start"),
        *aggregates,
    )


def split_into_episodes(
    attacks: DataFrame, gap_seconds: int = EPISODE_GAP_SECONDS
) -> DataFrame:
    attacks = with_period(attacks, gap_seconds)
    periods = with_episode_start(summarise_periods(attacks), gap_seconds)
    source_stats = (
        join_by_size(attacks, periods.select(*PERIOD_KEY, "episode_start"), PERIOD_KEY)
        .groupBy(*EPISODE_KEY, "source_address")
        .agg(
            F.max("start_time").alias("last"),
            count("*").alias("records"),
            *sum_measures("bytes"),
        )
    )
    return source_stats.groupBy(*EPISODE_KEY).agg(
        F.max("last").alias("last_start"),
        seconds_between(col("episode_start"), F.max("last")).alias("span_seconds"),
        F.sum("records").alias("records"),
        count("*").alias("sources"),
        F.sum("total_bytes").alias("total_bytes"),
    )


def attack_episodes(
    spark: SparkSession, input_dir: str, pause_seconds: int = EPISODE_GAP_SECONDS
) -> DataFrame:
    """Split each host's attack traffic into episodes and report their duration and volume."""
    return split_into_episodes(read_attacks(spark, input_dir), pause_seconds)
