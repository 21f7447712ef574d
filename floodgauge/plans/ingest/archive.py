"""An archive of typed records that ingests each capture file atomically and exactly once."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if

from floodgauge.functions.arithmetic import try_cast_bigint, to_wide_integer
from floodgauge.sources.captures import (
    list_capture_names,
    read_captures,
    read_named_captures,
)
from floodgauge.sources.versioned import VersionedTable
from floodgauge.sources.workspace import resolve_job_folder

# Limits how much work is lost if a run is interrupted.
INPUTS_PER_COMMIT = 1000


def build_manifest(records: DataFrame) -> DataFrame:
    """Return one summary row per file with records. Totals that overflow a bigint are null."""
    totals = (
        try_cast_bigint(F.sum(to_wide_integer(name))).alias(f"total_{name}")
        for name in ("packets", "bytes")
    )
    return records.groupBy("file_name").agg(
        count("*").alias("records"),
        count_if("is_ddos").alias("ddos_records"),
        *totals,
        F.min("start_time").alias("first_start"),
        F.max("start_time").alias("last_start"),
    )


def capture_archive_publish(
    spark: SparkSession,
    input_dir: str,
    archive_dir: str | None = None,
    drill: bool = False,
) -> DataFrame:
    """Publish capture files whose names are not yet in the archive, and return its manifest.

    The archive can be the input of any capture analysis. Setting `drill` first simulates an
    interrupted write: one input's records are written but not committed, and must stay invisible
    to readers. The drill is always enabled when `archive_dir` is not given.
    """
    archive = VersionedTable(resolve_job_folder(spark, "capture_archive", archive_dir))
    new_files = sorted(
        set(list_capture_names(spark, input_dir)).difference(archive.inputs())
    )
    read_batch = partial(read_named_captures, spark, input_dir)
    if new_files and (drill or archive_dir is None):
        archive.write_attempt(read_batch(new_files[:1]), archive.next_version())
    for offset in range(0, len(new_files), INPUTS_PER_COMMIT):
        archive.add_inputs(new_files[offset : offset + INPUTS_PER_COMMIT], read_batch)
    return build_manifest(archive.read_or_empty(read_captures(spark, input_dir).schema))
