"""Live traffic totals per service and per host."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if, explode, isnotnull, window

from floodgauge.functions.times import period_number, period_start
from floodgauge.plans.traffic.services import get_latest_descriptions
from floodgauge.schema import MEASURES, SERVICE_KEY
from floodgauge.sources.catalog import read_catalog
from floodgauge.sources.wire import inspect_live_lines
from floodgauge.sources.workspace import cached
from floodgauge.streaming.health import LATE_SECONDS, delay_seconds
from floodgauge.streaming.runtime import LiveRun, Source, resolve_input_folder
from floodgauge.streaming.totals import (
    sum_columns,
    with_initial_totals,
    with_bigint_totals,
)

SLIDE_SECONDS = 30
SLIDES_PER_WINDOW = 2

_VOLUME_COLUMNS = ("records", "total_packets", "total_bytes")


def count_services(records: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Sum traffic per service, then join descriptions so a batch joins only updated services."""
    counts = (
        with_initial_totals(records)
        .groupBy(*SERVICE_KEY)
        .agg(*sum_columns(*_VOLUME_COLUMNS))
    )
    enriched_df = counts.join(descriptions, list(SERVICE_KEY), "left")
    return with_bigint_totals(
        enriched_df.select(*SERVICE_KEY, "description", *_VOLUME_COLUMNS)
    )


def sum_partial_windows(lines: DataFrame) -> DataFrame:
    """Compute partial sums per host and sliding `end_time` window, bucketed by arrival time.

    With a watermark on `end_time`, one future-dated line would make all others late. Bucketing by
    arrival time lets the arrival watermark evict old state without ever dropping a line.
    """
    on_time_df = (
        inspect_live_lines(lines)
        .filter("is_decoded")
        .filter(delay_seconds() <= LATE_SECONDS)
    )
    slide_index = period_number(col("end_time"), SLIDE_SECONDS)
    window_starts = [
        period_start(slide_index - offset, SLIDE_SECONDS)
        for offset in range(SLIDES_PER_WINDOW)
    ]
    return (
        with_initial_totals(on_time_df)
        .withColumn("window_start", explode(array(*window_starts)))
        .groupBy("destination_address", "window_start", window("arrival", "10 minutes"))
        .agg(*sum_columns(*_VOLUME_COLUMNS))
    )


def count_deduplicated(records: DataFrame) -> DataFrame:
    """Return per-host traffic totals deduplicated by `line_id`, plus the duplicate row count."""
    df = records.select("line_id", "destination_address", *MEASURES)
    deduplicated_df = with_initial_totals(df.dropDuplicates(["line_id"]))
    is_deduplicated = isnotnull("records")
    volume_sums = sum_columns(*_VOLUME_COLUMNS)
    duplicate_count = (count_if(~is_deduplicated) - count_if(is_deduplicated)).alias(
        "replayed_rows"
    )
    grouped_by_host = deduplicated_df.unionByName(df, allowMissingColumns=True).groupBy(
        "destination_address"
    )
    return with_bigint_totals(grouped_by_host.agg(*volume_sums, duplicate_count))


def live_service_counts(
    spark: SparkSession,
    source: Source,
    checkpoint_dir: str | None = None,
    catalog_dir: str | None = None,
) -> DataFrame:
    """Count live traffic per service as it arrives, named from the port catalogue."""
    catalog = read_catalog(
        spark, resolve_input_folder(source, catalog_dir, "the port catalogue")
    )
    run = LiveRun.open(spark, "live_service_counts", source, checkpoint_dir)
    with cached(get_latest_descriptions(catalog)) as descriptions:
        return run.upsert_to(
            "services", SERVICE_KEY, count_services(run.records(), descriptions)
        )


def live_target_windows(
    spark: SparkSession, source: Source, checkpoint_dir: str | None = None
) -> DataFrame:
    """Aggregate live traffic per host in sliding one-minute windows, excluding late lines."""
    run = LiveRun.open(spark, "live_target_windows", source, checkpoint_dir)
    group_key = ["destination_address", "window_start"]
    partial_sums = run.upsert_to(
        "window_parts", [*group_key, "window"], sum_partial_windows(run.timed_lines())
    )
    return with_bigint_totals(
        partial_sums.groupBy(group_key).agg(*sum_columns(*_VOLUME_COLUMNS))
    )


def live_replay_safe_totals(
    spark: SparkSession, source: Source, checkpoint_dir: str | None = None
) -> DataFrame:
    """Maintain live totals per host, deduplicating rows the relay replays, however late.

    Line IDs are never evicted from the state store. Each batch looks up only the IDs it contains.
    """
    run = LiveRun.open(spark, "live_replay_safe_totals", source, checkpoint_dir)
    if not run.feed.is_numbered:
        raise ValueError(
            "replays can only be told from new lines by the relay's line ids"
        )
    return run.upsert_to(
        "totals", ["destination_address"], count_deduplicated(run.records())
    )
