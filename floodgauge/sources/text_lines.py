"""Read text files into a DataFrame of numbered lines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    struct,
    substring_index,
    url_decode,
    xxhash64,
)

from floodgauge.operators.joins import broadcast_limit
from floodgauge.sources.files import Location

_BYTES_PER_SHIFT = 32


def _input_name(uri: Column) -> Column:
    """Extract the file name from a URI, or the parent directory name for a Spark part file."""
    name = substring_index(regexp_replace(uri, r"/part-\d+[^/]*$", ""), "/", -1)
    return url_decode(replace(name, lit("+"), lit("%2B")))


def split_origin(*leading_fields: str) -> Column:
    """Build the `origin` struct of file metadata, which identifies and orders input splits."""
    fields = (*leading_fields, "file_path", "file_block_start")
    return struct(*(col(f"_metadata.{field}").alias(field) for field in fields)).alias(
        "origin"
    )


def with_split_origin(
    lines: DataFrame, few_splits: bool, partition_by: Sequence[Column] = ()
) -> DataFrame:
    """Add a 1-based `line_id`, ordered by `origin` and position within each `partition_by` group.

    `lines` must come directly from a file scan. Numbering requires a second scan, but avoids
    shuffling the lines if `few_splits` allows the per-split offsets to be broadcast. Spark prunes
    this work from queries that don't use `line_id`.
    """
    indexed = lines.withColumns(
        {"split": xxhash64("origin"), "position": monotonically_increasing_id()}
    )
    split_stats = indexed.groupBy("split").agg(
        F.min("origin").alias("origin"),
        F.max("position").alias("last_position"),
        count("*").alias("lines"),
    )
    last_line_id = F.sum("lines").over(
        Window.partitionBy(*partition_by).orderBy("origin")
    )
    offsets = split_stats.select(
        "split", (last_line_id - col("last_position")).alias("shift")
    )
    joined = indexed.join(
        broadcast(offsets) if few_splits else offsets, "split", "left"
    )
    return joined.select(
        (col("position") + col("shift")).alias("line_id"), *lines.columns
    )


def _estimate_max_splits(raw_lines: DataFrame, inputs: Sequence[Location]) -> int:
    spark = raw_lines.sparkSession
    split_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    full_splits = sum(location.size() for location in inputs) // split_bytes
    return (
        full_splits
        + len(raw_lines.inputFiles())
        + spark.sparkContext.defaultParallelism
    )


def read_text_lines(
    spark: SparkSession, inputs: Sequence[Location], number_apart: bool = False
) -> DataFrame:
    """Read files or part-file directories into one DataFrame of `line_id`, `file_name` and `line`.

    Lines are numbered across all files in path order, or per input if `number_apart` is set.
    """
    raw_lines = spark.read.text([location.as_pattern() for location in inputs])
    few_splits = _BYTES_PER_SHIFT * _estimate_max_splits(
        raw_lines, inputs
    ) <= broadcast_limit(spark)
    file_name = _input_name(col("origin.file_path"))
    lines = raw_lines.select(split_origin(), col("value").alias("line"))
    numbered = with_split_origin(lines, few_splits, [file_name] if number_apart else [])
    return numbered.select("line_id", file_name.alias("file_name"), "line")
