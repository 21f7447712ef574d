"""Storage helpers for intermediate results. All of them tolerate executor loss."""

import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from floodgauge.sources.files import Location

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> Location:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="floodgauge-"))
        folder = context.getCheckpointDir()
    return Location(spark, folder)


def resolve_job_folder(
    spark: SparkSession, job_name: str, path: str | None = None
) -> Location:
    """Return `path` if given, otherwise a unique location for the job in the shared folder."""
    return (
        Location(spark, path)
        if path
        else get_shared_folder(spark) / f"{job_name}-{uuid.uuid4().hex}"
    )


def create_scratch_folder(spark: SparkSession) -> Location:
    """Create an empty folder under the shared folder that is deleted on application exit."""
    folder = resolve_job_folder(spark, "scratch")
    folder.make_folder()
    folder.remove_at_exit()
    return folder


def stored(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as a temporary Parquet table that lasts until the application exits.

    This truncates the lineage and enables column pruning on later reads.
    """
    path = str(create_scratch_folder(rows.sparkSession) / "rows")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` in memory, spilling to disk, for the duration of the `with` block."""
    if rows.storageLevel != StorageLevel.NONE:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame via Arrow, which keeps size statistics and avoids Python tasks."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def materialize_summary(summary: DataFrame) -> DataFrame:
    """Materialize a summary on the driver. Its row count must not depend on the input size."""
    return create_local_dataframe(
        summary.sparkSession, summary.collect(), summary.schema
    )
