"""Decoding the capture files and the port catalogue, and accounting for what is dropped."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from floodgauge.functions.arithmetic import percent
from floodgauge.sources.captures import read_capture_lines, read_captures
from floodgauge.sources.catalog import (
    copy_catalog,
    find_malformed_lines,
    read_catalog,
    read_catalog_lines,
)
from floodgauge.sources.versioned import publish
from floodgauge.sources.wire import with_outcome
from floodgauge.sources.workspace import resolve_job_folder


def count_outcomes(lines: DataFrame) -> DataFrame:
    counts = (
        with_outcome(lines)
        .groupBy("file_name", "outcome")
        .agg(count("*").alias("line_count"), F.min("line_id").alias("first_line_id"))
    )
    lines_per_file = F.sum("line_count").over(Window.partitionBy("file_name"))
    return counts.withColumn("percent", percent("line_count", lines_per_file))


def capture_ingest(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode the capture files into typed, labelled records and store them for later analyses.

    The port catalogue is also copied. Capture analyses that use the output folder as their input
    skip decoding and read only the columns they need.
    """
    folder = resolve_job_folder(spark, "capture_ingest", output_dir)
    records = publish(read_captures(spark, input_dir), "capture_ingest", str(folder))
    copy_catalog(input_dir, folder)
    print(f"Kept {records.count()} records")
    return records


def capture_reject_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each capture file's accepted lines, and its rejected lines by reason."""
    return count_outcomes(read_capture_lines(spark, input_dir))


def port_catalog_load(
    spark: SparkSession, input_dir: str, strict: bool = False
) -> DataFrame:
    """Read the port catalogue, dropping malformed lines or, if strict, refusing it for them."""
    catalog = read_catalog(spark, input_dir, strict)
    print(f"Kept {catalog.count()} catalogue entries")
    return catalog


def port_catalog_strict_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the lines for which a strict load would refuse the port catalogue."""
    return find_malformed_lines(read_catalog_lines(spark, input_dir))
