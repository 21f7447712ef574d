"""Dashboard summaries: flat space-separated UTF-8 files with a header line, such as `ips.csv`."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from floodgauge.sources.files import Location

# Schemas of the summaries that the dashboard reads.
SUMMARY_SCHEMAS = {
    "traffic": "type string, count bigint",
    "protocols": "protocol string, count bigint",
    "services": "service string, count bigint, description string",
    "ips": "ip string, total double, ddos double",
    "gaussians": "type string, mean double, stddev double",
}

SUMMARY_FORMAT = {
    "sep": " ",
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def summary_file(folder: Location, name: str) -> Location:
    return folder / f"{name}.csv"


def _ownership_marker(folder: Location, name: str) -> Location:
    return folder / "_exported" / name


def require_replaceable(folder: Location, name: str) -> None:
    """Raise `FileExistsError` if the summary exists but was not written by `write_summary`."""
    if (
        summary_file(folder, name).exists()
        and not _ownership_marker(folder, name).exists()
    ):
        raise FileExistsError(
            f"{summary_file(folder, name)} was written by something else"
        )


def write_summary(df: DataFrame, folder: Location, name: str) -> None:
    """Write a small DataFrame as a single summary file, quoting values that contain spaces.

    The previous version, if any, is moved to `_replaced`.
    """
    require_replaceable(folder, name)
    target = summary_file(folder, name)
    write_id = uuid.uuid4().hex
    columns = StructType.fromDDL(SUMMARY_SCHEMAS[name]).names
    staging = folder / f"_writing-{write_id}"
    sorted_df = df.toDF(*columns).repartition(1).sortWithinPartitions(columns[0])
    sorted_df.write.options(**SUMMARY_FORMAT).csv(str(staging))
    (part_file,) = staging.glob("part-*")
    # A local checksum file would make the summary unreadable once anyone edits it.
    (staging / f".{part_file.name}.crc").remove()
    if not _ownership_marker(folder, name).exists():
        _ownership_marker(folder, name).write_text("")
    if target.exists():
        (folder / "_replaced").make_folder()
        target.move_to(summary_file(folder / "_replaced", f"{name}-{write_id}"))
    part_file.move_to(target)
    staging.remove()


def read_summary(folder: Location, name: str) -> DataFrame:
    """Read a summary with its schema. Empty numeric fields are null; empty strings stay empty."""
    reader = folder.spark.read.schema(SUMMARY_SCHEMAS[name])
    reader = reader.options(**SUMMARY_FORMAT, mode="FAILFAST", multiLine=True)
    return reader.csv(summary_file(folder, name).as_pattern()).fillna("")
