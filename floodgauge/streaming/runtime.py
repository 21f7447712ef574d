"""Run streaming queries that read a feed and write to tables stored next to the checkpoint."""

import threading
import warnings
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from floodgauge.functions.times import to_instant
from floodgauge.sources.files import Location
from floodgauge.sources.versioned import VersionedTable
from floodgauge.sources.wire import decode_live_records, inspect_live_lines
from floodgauge.sources.workspace import resolve_job_folder
from floodgauge.streaming.feeds import (
    RELAY_LOG,
    Backlog,
    Feed,
    StoredLog,
    TextFeed,
    is_heartbeat,
)

SOCKET_PREFIX = "socket://"
FOLLOW_PREFIX = "follow:"

# Defaults, applied unless set on the session. RocksDB keeps state off-heap, so the number of flows
# is limited by disk; changelog checkpointing writes only each batch's changes. Merging sessions
# within each partition avoids shuffling all of a hot flow's lines to a single task.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

MAX_VERSIONS_AT_START = 1000

_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_QUERY_START_LOCK = threading.Lock()

Source = str | Feed
BatchHandler = Callable[[DataFrame, int], None]


def is_input_folder(source: Source) -> bool:
    return not (
        isinstance(source, Feed)
        or str(source).startswith((SOCKET_PREFIX, FOLLOW_PREFIX))
    )


def resolve_input_folder(source: Source, folder: str | None, description: str) -> str:
    """Return the location of a job's side input: `folder` if given, otherwise the source folder."""
    if not folder and not is_input_folder(source):
        raise ValueError(f"a live source needs a separate folder with {description}")
    return folder or source


def open_feed(
    spark: SparkSession, source: Source, folder: Location, in_order: bool
) -> Feed:
    """Resolve a source to a feed. Any spool files are written under the job's folder."""
    if isinstance(source, Feed):
        return source
    if is_input_folder(source):
        log = Location(spark, source) / RELAY_LOG
        return Backlog(log) if in_order else StoredLog(log)
    if source.startswith(FOLLOW_PREFIX):
        return TextFeed.from_folder(
            source.removeprefix(FOLLOW_PREFIX), folder / "spool"
        )
    address = urlsplit(source)
    if not address.hostname or not address.port:
        raise ValueError(f"expected {SOCKET_PREFIX}host:port, not {source}")
    return TextFeed.from_socket(address.hostname, address.port, folder / "spool")


def _state_partitions(spark: SparkSession) -> int:
    """Choose the state partition count. Each commits on every batch, and AQE can't coalesce them.

    A cluster may still be starting executors, so there the shuffle partition count is the minimum.
    """
    sc = spark.sparkContext
    min_partitions = (
        1 if sc.master.startswith("local") else int(spark.conf.get(_PARTITIONS_SETTING))
    )
    return max(min_partitions, sc.defaultParallelism)


@contextmanager
def _state_settings(spark: SparkSession) -> Iterator[None]:
    """Apply the state defaults temporarily, since a query copies the session config at startup."""
    defaults = STATE_SETTINGS | {_PARTITIONS_SETTING: str(_state_partitions(spark))}
    unset_keys = [name for name in defaults if spark.conf.get(name, None) is None]
    for name in unset_keys:
        spark.conf.set(name, defaults[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)


def _warn_of_late_lines(query: StreamingQuery) -> None:
    operators = (
        op for progress in query.recentProgress for op in progress.stateOperators
    )
    if any(operator.numRowsDroppedByWatermark for operator in operators):
        warnings.warn(
            "the feed was out of order: lines behind the watermark were left out"
        )


@dataclass(frozen=True)
class LiveRun:
    """A streaming job's feed and checkpoint folder."""

    feed: Feed
    folder: Location

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        job_name: str,
        source: Source,
        checkpoint_dir: str | None,
        in_order: bool = False,
    ) -> "LiveRun":
        folder = resolve_job_folder(spark, job_name, checkpoint_dir)
        feed = open_feed(spark, source, folder, in_order)
        if in_order and not feed.is_ordered:
            raise ValueError(f"{job_name} needs a feed in arrival order")
        return cls(feed, folder)

    def records(self) -> DataFrame:
        return decode_live_records(self.feed.lines())

    def records_and_ticks(self) -> DataFrame:
        """Return decoded records and heartbeats. Heartbeats have only `line_id` and `received_at`."""
        return inspect_live_lines(self.feed.lines()).filter(
            col("is_decoded") | is_heartbeat()
        )

    def timed_lines(self) -> DataFrame:
        """Return the lines with an `arrival` timestamp, watermarked if the feed is ordered.

        The watermark delay is one second because lines with equal timestamps can span two batches.
        """
        lines = self.feed.lines().withColumn("arrival", to_instant(col("received_at")))
        return (
            lines.withWatermark("arrival", "1 second")
            if self.feed.is_ordered
            else lines
        )

    def table(self, name: str, key: Sequence[str] = ()) -> VersionedTable:
        """Open one of the job's tables, versioned by batch ID.

        Batches never rewrite a table, so a keyed table with many versions is compacted up front.
        """
        table = VersionedTable(self.folder / name, key)
        if key and len(table.versions()) > MAX_VERSIONS_AT_START:
            table.compact()
        return table

    def for_each_batch(
        self, stream: DataFrame, handler: BatchHandler, output_mode: str = "append"
    ) -> None:
        """Run the stream until the feed ends. A batch may be reprocessed after a restart."""
        writer = (
            stream.writeStream.outputMode(output_mode)
            .option("checkpointLocation", str(self.folder / "checkpoint"))
            .trigger(**self.feed.trigger)
            .foreachBatch(handler)
        )
        with _QUERY_START_LOCK, _state_settings(stream.sparkSession):
            query = writer.start()
        try:
            self.feed.drive(query)
        finally:
            query.stop()
        _warn_of_late_lines(query)

    def saved_state(self) -> DataFrame | None:
        """Read the state store as of the last committed batch, or return None if there is none."""
        checkpoint = self.folder / "checkpoint"
        batch_ids = (checkpoint / "commits").names("[0-9]*")
        reader = self.folder.spark.read.format("statestore")
        return (
            reader.load(str(checkpoint), batchId=max(map(int, batch_ids)))
            if batch_ids
            else None
        )

    def append_to(self, name: str, stream: DataFrame) -> DataFrame:
        """Append the stream's finalised rows to a table and return the table's contents."""
        table = self.table(name)
        self.for_each_batch(stream, table.append)
        return table.read_or_empty(stream.schema)

    def upsert_to(
        self, name: str, key: Sequence[str], aggregation: DataFrame
    ) -> DataFrame:
        """Upsert a streaming aggregation's updates into a table and return the table's contents."""
        table = self.table(name, key)
        self.for_each_batch(aggregation, table.append, "update")
        return table.read_or_empty(aggregation.schema)
