"""Decode the live feed and monitor its data quality and feature drift from the fitted attacks."""

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, try_divide, when

from floodgauge.functions.conditions import lookup_group_summary
from floodgauge.functions.features import measured_byte_rate
from floodgauge.functions.times import floor_time, seconds_between
from floodgauge.operators.quartiles import QUARTILES, compute_exact_quartiles
from floodgauge.operators.reshape import unpivot_variables, variable_name
from floodgauge.plans.distributions.fits import VARIABLE_INPUTS
from floodgauge.schema import RECORD_VARIABLES
from floodgauge.sources.captures import materialize_captures
from floodgauge.sources.wire import inspect_live_lines
from floodgauge.sources.workspace import cached
from floodgauge.streaming.feeds import is_heartbeat
from floodgauge.streaming.runtime import LiveRun, Source, resolve_input_folder

LATE_SECONDS = 300

_LINE_COUNTS = ("received", "decoded", "rejected", "late")
_BAND_KEY = ["variable", "band"]


def delay_seconds() -> Column:
    """Return the seconds from `end_time` to `received_at`, or null without a valid end time."""
    return seconds_between(col("end_time"), col("received_at"))


def compute_line_health(lines: DataFrame) -> DataFrame:
    """Compute per-line health metrics to aggregate by minute. Only rejected lines keep raw text."""
    is_decoded = col("is_decoded")
    delay = when(is_decoded, delay_seconds())
    return inspect_live_lines(lines).select(
        "line_id",
        "received_at",
        when(~is_decoded, col("line")).alias("line"),
        floor_time(col("received_at"), 60).alias("minute_start"),
        lit(1).alias("received"),
        is_decoded.cast("int").alias("decoded"),
        (~is_decoded).cast("int").alias("rejected"),
        when(delay > LATE_SECONDS, 1).otherwise(0).alias("late"),
        delay.alias("max_delay_seconds"),
    )


def aggregate_health_per_minute(metrics: DataFrame) -> DataFrame:
    return metrics.groupBy("minute_start").agg(
        *(F.sum(name).alias(name) for name in _LINE_COUNTS),
        F.max("max_delay_seconds").alias("max_delay_seconds"),
    )


def _quartile_band(quartiles: Row) -> Column:
    """Return a value's band index: the number of its variable's quartiles that it exceeds."""
    return sum(
        (col(quartiles.variable) > quartiles[f"q{k}"]).cast("int") for k in QUARTILES
    )


def count_bands(
    records: DataFrame, quartiles: DataFrame, count_column: str
) -> DataFrame:
    """Count values per quartile band into `count_column`, for each variable that has quartiles."""
    quartile_rows = quartiles.collect()
    bands = {
        variable: lookup_group_summary(quartile_rows, variable, (), _quartile_band)
        for variable in RECORD_VARIABLES
    }
    banded_df = records.withColumns(measured_byte_rate()).withColumns(bands)
    counts = (
        unpivot_variables(banded_df, RECORD_VARIABLES)
        .groupBy("variable_no", "value")
        .count()
    )
    columns = variable_name(RECORD_VARIABLES), col("value").cast("int"), "count"
    return counts.select(*columns).toDF(*_BAND_KEY, count_column)


def compare_bands(
    quartiles: DataFrame, capture_counts: DataFrame, live_counts: DataFrame
) -> DataFrame:
    def compute_share(count_column: str) -> Column:
        return try_divide(
            count_column, F.sum(count_column).over(Window.partitionBy("variable"))
        )

    bands = explode(lit([0, *QUARTILES])).alias("band")
    counts = quartiles.select("variable", bands).join(capture_counts, _BAND_KEY, "left")
    counts = counts.join(live_counts, _BAND_KEY, "left").fillna(0)
    return counts.select(
        *_BAND_KEY,
        compute_share("capture_values").alias("capture_share"),
        "live_values",
        compute_share("live_values").alias("live_share"),
    )


def live_records_decode(
    spark: SparkSession, source: Source, checkpoint_dir: str | None = None
) -> DataFrame:
    """Decode the unlabelled live feed into a table of typed records."""
    run = LiveRun.open(spark, "live_records_decode", source, checkpoint_dir)
    return run.append_to("records", run.records())


def live_feed_health(
    spark: SparkSession, source: Source, checkpoint_dir: str | None = None
) -> DataFrame:
    """Count malformed and late live lines per minute, and quarantine the malformed ones."""
    run = LiveRun.open(spark, "live_feed_health", source, checkpoint_dir)
    metrics_table = run.table("minute_parts")
    quarantine_table = run.table("quarantine")
    lines = run.feed.lines().filter(~is_heartbeat())

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as metrics:
            rejected_df = metrics.filter(col("rejected") == 1)
            quarantine_table.append(rejected_df.select(lines.columns), batch_id)
            metrics_table.append(aggregate_health_per_minute(metrics), batch_id)

    stream = compute_line_health(lines)
    run.for_each_batch(stream, process_batch)
    return aggregate_health_per_minute(
        metrics_table.read_or_empty(aggregate_health_per_minute(stream).schema)
    )


def live_feature_drift(
    spark: SparkSession,
    source: Source,
    checkpoint_dir: str | None = None,
    captures_dir: str | None = None,
) -> DataFrame:
    """Detect feature drift by comparing live records with the quartiles of captured attacks."""
    captures_dir = resolve_input_folder(source, captures_dir, "labelled captures")
    attacks = materialize_captures(spark, captures_dir, VARIABLE_INPUTS).filter(
        "is_ddos"
    )
    quartiles = compute_exact_quartiles(
        attacks.withColumns(measured_byte_rate()), RECORD_VARIABLES
    )
    run = LiveRun.open(spark, "live_feature_drift", source, checkpoint_dir)
    live_counts = run.upsert_to(
        "bands", _BAND_KEY, count_bands(run.records(), quartiles, "live_values")
    )
    return compare_bands(
        quartiles, count_bands(attacks, quartiles, "capture_values"), live_counts
    )
