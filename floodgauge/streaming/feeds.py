"""Streaming sources. Each feed's `lines` stream has `line_id`, `received_at` and `line` columns."""

import math
import uuid
from abc import ABC, abstractmethod
from collections import deque

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, isnull, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from floodgauge.functions.times import from_instant
from floodgauge.sources.files import Location
from floodgauge.sources.text_lines import split_origin, with_split_origin
from floodgauge.sources.workspace import cached, create_scratch_folder

RELAY_LOG = "live_lines.parquet"
RELAY_SCHEMA = "line_id bigint, received_at timestamp_ntz, line string"

EVERY_SECOND_TRIGGER = {"processingTime": "1 second"}
IMMEDIATE_TRIGGER = {"processingTime": "0 seconds"}

# Limit each batch from a file source to about one input split per core.
_BATCH_BYTES_PER_CORE = 128 * 1024 * 1024

# A spooled line's ID holds its position in the batch in this many low bits, and the batch ID above.
_BATCH_SHIFT = 36
_MIN_LINES_PER_TASK = 20_000


def is_heartbeat() -> Column:
    """Return a predicate matching heartbeat rows, which have a timestamp but a null `line`.

    Heartbeats keep triggering batches while a feed has no data, so that idle flows time out,
    sessions close and pending alerts are emitted.
    """
    return isnull("line")


def _batch_bytes(spark: SparkSession) -> int:
    return _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


class Feed(ABC):
    """Base class that provides a stream of lines and controls how a query over it runs."""

    trigger = EVERY_SECOND_TRIGGER
    # Whether batches are in arrival order: no line was received before one in an earlier batch.
    is_ordered = True
    # Whether `line_id` is assigned by the relay, so that a duplicate ID indicates a replayed row.
    is_numbered = True

    @abstractmethod
    def lines(self) -> DataFrame:
        """Return the streaming DataFrame."""

    @abstractmethod
    def drive(self, query: StreamingQuery) -> None:
        """Block until the query has consumed all input, or indefinitely for an unbounded source."""


class StoredLog(Feed):
    """A feed of relay log Parquet files not yet checkpointed, read in no guaranteed order."""

    is_ordered = False

    def __init__(
        self,
        log: Location,
        files_per_batch: int | None = None,
        trigger: dict = IMMEDIATE_TRIGGER,
        schema: StructType | str = RELAY_SCHEMA,
    ):
        self.log = log
        self.files_per_batch = files_per_batch
        self.trigger = trigger
        self.schema = schema

    def lines(self) -> DataFrame:
        reader = self.log.spark.readStream.schema(self.schema)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        elif not self.is_ordered:
            reader = reader.option("maxBytesPerTrigger", _batch_bytes(self.log.spark))
        # The file stream source accepts a directory or a glob, but not a single file path.
        path = (
            self.log
            if self.log.is_folder()
            else self.log.parent / f"{{{self.log.name}}}"
        )
        return reader.parquet(str(path))

    def drive(self, query: StreamingQuery) -> None:
        query.processAllAvailable()


class Backlog(StoredLog):
    """A feed that reads all unprocessed log files in one batch, so storage order doesn't matter.

    Set `files_per_batch` only if the files were written in arrival order.
    """

    is_ordered = True


class TextFeed(Feed):
    """A feed of raw text, given as `line` and `origin` columns, with no relay IDs or timestamps.

    A separate ingestion query acts as the relay. It assigns IDs in arrival order, stamps lines with
    the batch start time, adds a heartbeat, and writes them to files in the `spool` folder. The job
    streams from those files, so it can resume even though a socket source is not replayable.
    """

    is_numbered = False

    def __init__(
        self, text: DataFrame, spool: Location, resumable: bool, ticking: bool = True
    ):
        self.text = text
        self.ticking = ticking
        self._unread = spool / "unread"
        self._read = spool / "read"
        self._checkpoint = (
            spool / "checkpoint" if resumable else create_scratch_folder(spool.spark)
        )
        self._connection = "batch" if resumable else uuid.uuid4().hex
        self._spooled: deque[Location] = deque()
        self._unread.make_folder()

    @classmethod
    def from_socket(cls, host: str, port: int, spool: Location) -> "TextFeed":
        """Create a feed from a TCP socket. One partition preserves order until IDs are assigned."""
        text = spool.spark.readStream.format("socket").load(
            host=host, port=port, numPartitions=1
        )
        return cls(
            text.toDF("line").withColumn("origin", lit(0)), spool, resumable=False
        )

    @classmethod
    def from_folder(
        cls, folder: str, spool: Location, ticking: bool = True
    ) -> "TextFeed":
        """Create a feed of text files arriving in a folder, by modification time and then name."""
        reader = spool.spark.readStream.option(
            "maxBytesPerTrigger", _batch_bytes(spool.spark)
        )
        columns = col("value").alias("line"), split_origin("file_modification_time")
        return cls(
            reader.text(folder).select(*columns), spool, resumable=True, ticking=ticking
        )

    def lines(self) -> DataFrame:
        reader = self._unread.spark.readStream.schema(RELAY_SCHEMA)
        reader = reader.options(cleanSource="archive", sourceArchiveDir=str(self._read))
        # Unlike a recursive listing, a glob doesn't fail when a processed batch is deleted.
        return reader.parquet(f"{self._unread}/[0-9a-z]*/part-*")

    def drive(self, query: StreamingQuery) -> None:
        text = self.text
        if self.ticking:
            rate_reader = text.sparkSession.readStream.format("rate-micro-batch")
            heartbeats = rate_reader.load(rowsPerBatch=1, numPartitions=1).select(
                lit(None).alias("line")
            )
            text = text.unionByName(heartbeats, allowMissingColumns=True)
        timestamped_df = text.withColumn(
            "received_at", from_instant(current_timestamp())
        )
        writer = timestamped_df.writeStream.trigger(**self.trigger).foreachBatch(
            self._save
        )
        spool_query = writer.start(checkpointLocation=str(self._checkpoint))
        try:
            self.wait_for(spool_query, query)
        finally:
            spool_query.stop()

    def wait_for(self, *queries: StreamingQuery) -> None:
        """Block until any query terminates, propagating its exception if it failed."""
        while not any(query.awaitTermination(1) for query in queries):
            continue

    def _save(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_folder = self._unread / f"{self._connection}-{batch_id}"
        if batch_folder.exists():
            return
        with cached(batch_df) as lines, batch_folder.staging() as staging_folder:
            num_cores = lines.sparkSession.sparkContext.defaultParallelism
            num_partitions = min(
                num_cores, math.ceil((lines.count() + 1) / _MIN_LINES_PER_TASK)
            )
            line_id = (col("line_id") + (batch_id << _BATCH_SHIFT)).alias("line_id")
            numbered_df = with_split_origin(lines, few_splits=False).select(
                line_id, "received_at", "line"
            )
            numbered_df.repartition(num_partitions).write.parquet(str(staging_folder))
        self._trim()
        self._spooled.append(batch_folder)

    def _trim(self) -> None:
        """Delete this run's batches whose files have been consumed and archived to `read`."""
        while self._spooled and not self._spooled[0].names("part-*"):
            batch_folder = self._spooled.popleft()
            batch_folder.remove()
            (self._read / batch_folder.absolute_path).remove()
