"""Replay jobs that validate the live scorer on recorded traffic before it runs on a real feed."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from floodgauge.operators.ordering import (
    WHOLE_GROUP,
    range_bucket_hot_groups,
    running_sum,
    exclusive_running_sum,
)
from floodgauge.plans.detector.scoring import with_verdicts
from floodgauge.schema import FLOW_KEY, TOTALS
from floodgauge.sources.captures import (
    SCORING_COLUMNS,
    read_capture_files,
    read_captures,
)
from floodgauge.sources.files import Location
from floodgauge.sources.versioned import VersionedTable
from floodgauge.sources.workspace import cached, resolve_job_folder
from floodgauge.streaming.feeds import RELAY_LOG, RELAY_SCHEMA, Backlog, StoredLog
from floodgauge.streaming.memory import KeyedStateStore
from floodgauge.streaming.runtime import LiveRun
from floodgauge.streaming.scores import with_live_score
from floodgauge.streaming.totals import (
    sum_columns,
    with_initial_totals,
    with_bigint_totals,
)

_ARRIVAL_ORDER = ["delivery", "line_id"]
_RUN_KEY = [*FLOW_KEY, "run"]


class FirstBatchOnly(StoredLog):
    """A log feed that stops after one batch. A very long trigger interval prevents a second one."""

    def __init__(self, log: Location, files_per_batch: int):
        super().__init__(log, files_per_batch, {"processingTime": "36500 days"})

    def drive(self, query: StreamingQuery) -> None:
        while not query.awaitTermination(0.1):
            if query.lastProgress or query.status["message"].startswith("Waiting"):
                return


def _compute_run_offsets(bucketed: DataFrame, prior_totals: DataFrame) -> DataFrame:
    """Compute a flow's totals `before` each of its runs (range buckets). Flows have few runs.

    An unsplit flow starts from its totals in earlier batches, and has no row here if it is new.
    """
    is_split = col("run") != WHOLE_GROUP
    run_totals = bucketed.filter(is_split).groupBy(_RUN_KEY).agg(*sum_columns(*TOTALS))
    run_totals = run_totals.unionByName(
        prior_totals.withColumn("run", lit(WHOLE_GROUP))
    )
    flow_window = Window.partitionBy(*FLOW_KEY).orderBy("run")
    prefix_sums = struct(
        *(exclusive_running_sum(total, flow_window).alias(total) for total in TOTALS)
    )
    offsets = when(is_split, prefix_sums).otherwise(struct(*TOTALS))
    return run_totals.select(*_RUN_KEY, offsets.alias("before"))


def compute_live_verdicts(records: DataFrame, prior_totals: DataFrame) -> DataFrame:
    """Flag each record using its flow's running totals. Hot flows are bucketed to limit skew."""
    bucketed = range_bucket_hot_groups(
        records.dropna(subset=FLOW_KEY), FLOW_KEY, _ARRIVAL_ORDER, reusable=True
    )
    run_window = Window.partitionBy(_RUN_KEY).orderBy(_ARRIVAL_ORDER)
    running_totals = {
        total: coalesce(col("before")[total], lit(0)) + running_sum(total, run_window)
        for total in TOTALS
    }
    # Widen the measures after the join to keep the wider columns out of its shuffle.
    cumulative = with_initial_totals(
        bucketed.join(_compute_run_offsets(bucketed, prior_totals), _RUN_KEY, "left")
    ).withColumns(running_totals)
    return with_live_score(cumulative, prefix="live_").select(
        *SCORING_COLUMNS, "live_flagged"
    )


def compare_verdicts(live_verdicts: DataFrame) -> DataFrame:
    """Count records by label, live verdict (running totals) and batch verdict (whole flow)."""
    flagged = col("flagged")
    batch_verdict = (
        when(flagged, "flagged").when(~flagged, "unflagged").otherwise("unscored")
    )
    group_columns = "is_ddos", "live_flagged", batch_verdict.alias("batch_verdict")
    return (
        with_verdicts(live_verdicts)
        .groupBy(*group_columns)
        .agg(count("*").alias("records"))
    )


def replayed_capture_evaluation(
    spark: SparkSession, input_dir: str, checkpoint_dir: str | None = None
) -> DataFrame:
    """Replay the labelled captures through the live scorer and compare verdicts with labels.

    The live scorer uses a flow's running totals, whereas the batch detector sees the whole flow.
    Resuming from a checkpoint decodes and replays the files added since the last run.
    """
    folder = resolve_job_folder(spark, "replayed_capture_evaluation", checkpoint_dir)
    staging_table = VersionedTable(folder / "decoded")
    captures = read_captures(spark, input_dir)
    columns = [
        *SCORING_COLUMNS,
        "line_id",
        lit(staging_table.next_version()).alias("delivery"),
    ]
    staging_table.folder.make_folder()
    staging_table.add_inputs(
        captures.inputFiles(),
        lambda new_files: read_capture_files(spark, input_dir, new_files).select(
            columns
        ),
    )

    run = LiveRun(
        Backlog(staging_table.folder, schema=captures.select(columns).schema), folder
    )
    stream = with_initial_totals(run.feed.lines())
    verdicts = run.table("verdicts")
    state_store = KeyedStateStore(
        run.table("memory"), FLOW_KEY, stream.select(*FLOW_KEY, *TOTALS).schema
    )

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as df:
            if df.filter("is_new").count():
                prior_totals = df.filter("NOT is_new").select(*FLOW_KEY, *TOTALS)
                verdicts.append(
                    compute_live_verdicts(df.filter("is_new"), prior_totals), batch_id
                )
                state_store.save(
                    df.groupBy(*FLOW_KEY).agg(*sum_columns(*TOTALS)), batch_id
                )

    run.for_each_batch(state_store.beside(stream), score_batch, "update")
    schema = captures.select(*SCORING_COLUMNS, lit(False).alias("live_flagged")).schema
    return compare_verdicts(verdicts.read_or_empty(schema))


def _split_log_into_files(log: Location, folder: Location) -> Location:
    """Split a log that starts as a single file, since a stream can only stop between files."""
    spark = log.spark
    parts = VersionedTable(folder / "parts")
    reader = spark.read.schema(RELAY_SCHEMA)
    files = reader.parquet(str(log)).inputFiles()
    if not parts.versions() and (len(files) != 1 or (folder / "checkpoint").exists()):
        return log

    def read_and_repartition(uris: list[str]) -> DataFrame:
        lines = reader.parquet(
            *(Location.of_uri(spark, uri).as_pattern() for uri in uris)
        )
        return lines.repartitionByRange(
            spark.sparkContext.defaultParallelism + 1, "line_id"
        )

    parts.add_inputs(files, read_and_repartition)
    return parts.folder


def live_restart_recovery(
    spark: SparkSession, input_dir: str, checkpoint_dir: str | None = None
) -> DataFrame:
    """Stop tracking live flows partway through the relay log, then resume from the checkpoint.

    The resulting flow state matches an uninterrupted run, provided the checkpoint file system
    and the state store work correctly.
    """
    folder = resolve_job_folder(spark, "live_restart_recovery", checkpoint_dir)
    log = _split_log_into_files(Location(spark, input_dir) / RELAY_LOG, folder)

    def track_flows(feed: StoredLog) -> DataFrame:
        run = LiveRun(feed, folder)
        last_received = F.max("received_at").alias("last_received_at")
        state = (
            with_initial_totals(run.records())
            .groupBy(*FLOW_KEY)
            .agg(*sum_columns(), last_received)
        )
        return run.upsert_to("flows", FLOW_KEY, with_bigint_totals(state))

    track_flows(FirstBatchOnly(log, max(len(log.names("[^_.]*")) // 2, 1)))
    return track_flows(StoredLog(log))
