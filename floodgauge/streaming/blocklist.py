"""A source address blocklist with expiring entries, updated from live verdicts.

Verdicts are counted per source and second. Only the last five minutes of counts are retained
between batches, so the cost scales with recent traffic rather than with every source ever seen.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnotnull, lit, when

from floodgauge.sources.files import Location
from floodgauge.sources.versioned import VersionedTable
from floodgauge.sources.workspace import cached
from floodgauge.streaming.history import second_to_timestamp, track_seconds
from floodgauge.streaming.runtime import LiveRun, Source

# Both the lookback window for verdicts and the duration of a block.
BLOCK_SECONDS = 300
MIN_FLAGGED_VERDICTS = 10

_COUNTS_SCHEMA = (
    "source_address string, second long, flagged long, verdicts long, listed long"
)


def with_block_start(verdicts: DataFrame, previous_counts: DataFrame) -> DataFrame:
    """Count verdicts per source and second, setting `listed` to the block start on qualifying rows.

    `previous_counts` holds the results for earlier seconds, which pass through unchanged.
    """
    counts = verdicts.groupBy("source_address", "second").agg(
        count_if("flagged").alias("flagged"), count("*").alias("verdicts")
    )
    counts = counts.withColumn("is_new", lit(True)).unionByName(
        previous_counts, allowMissingColumns=True
    )
    second = col("second")
    source_window = Window.partitionBy("source_address").orderBy("second")
    lookback_window = source_window.rangeBetween(1 - BLOCK_SECONDS, 0)
    flagged_count = F.sum("flagged").over(lookback_window)
    verdict_count = F.sum("verdicts").over(lookback_window)
    is_mostly_flagged = (flagged_count >= MIN_FLAGGED_VERDICTS) & (
        2 * flagged_count > verdict_count
    )
    should_block = (col("flagged") > 0) & is_mostly_flagged

    qualifies = col("qualifies")
    preceding_window = source_window.rowsBetween(Window.unboundedPreceding, -1)
    is_already_blocked = (
        second - F.max(when(qualifies, second)).over(preceding_window) <= BLOCK_SECONDS
    )
    block_start = when(is_already_blocked, None).when(
        qualifies, coalesce("listed", second)
    )
    return (
        counts.withColumn(
            "qualifies", isnotnull("listed") | (col("is_new") & should_block)
        )
        .withColumn("opening", block_start)
        .withColumn("listed", when(qualifies, F.max("opening").over(source_window)))
        .select(previous_counts.columns)
    )


def build_blocklist_entries(counts: DataFrame) -> DataFrame:
    """Return one row per blocklist entry, with `listed` and `expires` in epoch seconds."""
    grouped_counts = counts.filter(isnotnull("listed")).groupBy(
        "source_address", "listed"
    )
    return grouped_counts.agg((F.max("second") + BLOCK_SECONDS).alias("expires"))


def _with_expiry_status(entries: DataFrame, latest_second: int | None) -> DataFrame:
    timestamps = second_to_timestamp("listed", "listed_at"), second_to_timestamp(
        "expires", "expires_at"
    )
    return entries.select(
        "source_address", *timestamps, (col("expires") > latest_second).alias("active")
    )


def live_source_blocklist(
    spark: SparkSession,
    source: Source,
    checkpoint_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain the active blocklist and return all entries, including expired ones.

    A flagged verdict blocks its source for five minutes if at least ten, and more than half, of
    that source's verdicts in the last five minutes were flagged. The active blocklist is written
    to `output_dir`, which defaults to `blocklist` in the checkpoint folder.
    """
    run = LiveRun.open(
        spark, "live_source_blocklist", source, checkpoint_dir, in_order=True
    )
    blocklist_table = VersionedTable(
        Location(spark, output_dir or run.folder / "blocklist")
    )
    counts_table = run.table("recent_counts")
    expired_table = run.table("expired")

    def update_blocklist(
        verdicts: DataFrame, latest_second: int, batch_id: int
    ) -> None:
        retention_cutoff = latest_second - BLOCK_SECONDS
        previous_counts = counts_table.read_or_empty(
            f"{_COUNTS_SCHEMA}, is_open boolean", batch_id
        )
        with cached(
            with_block_start(
                verdicts, previous_counts.filter("NOT is_open").drop("is_open")
            )
        ) as counts:
            entries = build_blocklist_entries(counts)
            blocklist_table.replace(
                _with_expiry_status(entries, latest_second).filter("active"),
                blocklist_table.next_version(),
            )
            expired_table.append(
                entries.filter(col("expires") < latest_second), batch_id
            )
            retained_counts = counts.filter(col("second") >= retention_cutoff)
            retained_counts = retained_counts.withColumn(
                "is_open", col("second") >= latest_second
            )
            counts_table.replace(
                retained_counts, batch_id, {"newest": latest_second}, keep_previous=True
            )

    track_seconds(run, update_blocklist)
    recent_entries = build_blocklist_entries(counts_table.read_or_empty(_COUNTS_SCHEMA))
    return _with_expiry_status(
        expired_table.read_or_empty(recent_entries.schema).union(recent_entries),
        counts_table.note("newest"),
    )
