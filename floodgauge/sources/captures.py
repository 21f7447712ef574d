"""Readers for the raw, labelled capture files in an input directory.

Comma-separated paths or globs may be passed instead: `in/tcp.csv,in/udp.csv` or `in/*-sampled`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from floodgauge.schema import FLOW_KEY, MEASURES
from floodgauge.sources.catalog import CATALOG_FILE
from floodgauge.sources.files import Location
from floodgauge.sources.inputs import is_folder_of_inputs, resolve_input_files
from floodgauge.sources.text_lines import read_text_lines
from floodgauge.sources.versioned import VersionedTable, read_published
from floodgauge.sources.wire import decode_records
from floodgauge.sources.workspace import stored

CAPTURE_TABLE = "capture_lines.parquet"
CAPTURE_LINE_SCHEMA = "line_id bigint, file_name string, line string"
SAMPLE_SUFFIX = "-sampled"

# Columns required to score a record and evaluate the prediction.
SCORING_COLUMNS = (*FLOW_KEY, *MEASURES, "rate", "is_ddos")

_ROW_GROUP_BYTES = 64 * 1024 * 1024
_MIN_REPARTITION_BYTES = 1024 * 1024


def _list_captures(folder: Location) -> list[Location]:
    for pattern in (CAPTURE_TABLE, "*.{csv,csv.gz,csv.bz2}", f"*{SAMPLE_SUFFIX}"):
        if matches := [
            entry for entry in folder.glob(pattern) if entry.name != CATALOG_FILE
        ]:
            return matches
    return []


def find_captures(spark: SparkSession, input_dir: str) -> list[Location]:
    """Resolve explicit capture paths, or discover the captures in a directory.

    Discovery uses the first format available: the Parquet lines table, CSV files, then samples.
    """
    folder = Location(spark, input_dir)
    if not is_folder_of_inputs(folder):
        return [
            file
            for file in resolve_input_files(spark, input_dir)
            if file.name != CATALOG_FILE
        ]
    if captures := _list_captures(folder):
        return captures
    raise FileNotFoundError(f"no capture files in {folder}")


def read_capture_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read all capture files into one DataFrame with columns `line_id`, `file_name` and `line`."""
    captures = find_captures(spark, input_dir)
    if captures[0].name == CAPTURE_TABLE:
        return spark.read.schema(CAPTURE_LINE_SCHEMA).parquet(str(captures[0]))
    return read_text_lines(spark, captures)


def list_capture_names(spark: SparkSession, input_dir: str) -> list[str]:
    """Return the sorted capture file names without opening any text files."""
    captures = find_captures(spark, input_dir)
    if captures[0].name != CAPTURE_TABLE:
        return sorted({capture.name for capture in captures})
    names = read_capture_lines(spark, input_dir).select("file_name").distinct()
    return sorted(row.file_name for row in names.collect())


def read_named_captures(
    spark: SparkSession, input_dir: str, names: Sequence[str]
) -> DataFrame:
    """Read records from the named capture files. Line numbering restarts for each text file."""
    captures = find_captures(spark, input_dir)
    requested_names = set(names)
    if captures[0].name != CAPTURE_TABLE:
        files = [capture for capture in captures if capture.name in requested_names]
        return decode_records(read_text_lines(spark, files, number_apart=True))
    lines = read_capture_lines(spark, input_dir).filter(
        col("file_name").isin(requested_names)
    )
    return decode_records(_repartition_for_decoding(lines, captures))


def read_capture_files(
    spark: SparkSession, input_dir: str, uris: Sequence[str]
) -> DataFrame:
    """Read records from a subset of the URIs in `read_captures(...).inputFiles()`."""
    files = [Location.of_uri(spark, uri) for uri in uris]
    paths = [file.as_pattern() for file in files]
    if _is_ingested(spark, input_dir):
        return spark.read.parquet(*paths)
    if find_captures(spark, input_dir)[0].name == CAPTURE_TABLE:
        return decode_records(spark.read.schema(CAPTURE_LINE_SCHEMA).parquet(*paths))
    return decode_records(read_text_lines(spark, files))


def _repartition_for_decoding(
    lines: DataFrame, captures: Sequence[Location]
) -> DataFrame:
    """Repartition across all cores if read parallelism is low, since decoding dominates the cost.

    This applies to gzip files, which are not splittable, and to Parquet with few row groups.
    """
    cores = lines.sparkSession.sparkContext.defaultParallelism
    total_bytes = sum(capture.size() for capture in captures)
    num_splits = len(lines.inputFiles())
    if captures[0].name == CAPTURE_TABLE:
        num_splits = max(num_splits, total_bytes // _ROW_GROUP_BYTES)
    elif not all(capture.name.endswith(".gz") for capture in captures):
        return lines
    return (
        lines.repartition(cores)
        if total_bytes > _MIN_REPARTITION_BYTES and 4 * num_splits <= cores
        else lines
    )


def _is_ingested(spark: SparkSession, input_dir: str) -> bool:
    folder = Location(spark, input_dir)
    if not is_folder_of_inputs(folder) or not VersionedTable(folder).versions():
        return False
    # Prefer raw capture files: an archive in the same directory may cover only some of them.
    return not _list_captures(folder)


def read_captures(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the captures as labelled records, dropping lines that fail to decode.

    The output of `capture_ingest` or `capture_archive_publish` is read without decoding again.
    """
    if _is_ingested(spark, input_dir):
        return read_published(spark, input_dir)
    lines = read_capture_lines(spark, input_dir)
    return decode_records(
        _repartition_for_decoding(lines, find_captures(spark, input_dir))
    )


def materialize_captures(
    spark: SparkSession, input_dir: str, columns: Sequence[str] = SCORING_COLUMNS
) -> DataFrame:
    """Materialize selected columns of `read_captures` for plans that scan them more than once."""
    records = read_captures(spark, input_dir).select(*columns)
    return records if _is_ingested(spark, input_dir) else stored(records)
