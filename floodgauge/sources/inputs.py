"""Resolve a job's input argument: a directory, or comma-separated paths and glob patterns."""

import re

from pyspark.sql import SparkSession

from floodgauge.sources.files import Location

_COMMA_OUTSIDE_BRACES = re.compile(r",(?![^{]*})")


def _parse_paths(spark: SparkSession, path_spec: str) -> list[Location]:
    literal_path = Location(spark, path_spec)
    if literal_path.exists():
        return [literal_path]
    return [
        Location(spark, path) for path in _COMMA_OUTSIDE_BRACES.split(str(path_spec))
    ]


def is_folder_of_inputs(location: Location) -> bool:
    """Check whether the location is a directory that contains separate inputs.

    A directory of part files, such as a sample, counts as a single input instead.
    """
    if location.name.endswith(".parquet") or not location.exists():
        return False
    return location.is_folder() and not location.names(
        "part-[0-9][0-9][0-9][0-9][0-9]{,*.txt}"
    )


def resolve_input_files(spark: SparkSession, path_spec: str) -> list[Location]:
    """Expand paths and globs into deduplicated locations. Fails if any of them has no matches."""
    files_by_path = {}
    for path in _parse_paths(spark, path_spec):
        matches = [path] if path.exists() else path.parent.glob(path.name)
        if not matches:
            raise FileNotFoundError(f"no capture files at {path}")
        files_by_path |= {str(match): match for match in matches}
    return list(files_by_path.values())


def resolve_base_folder(spark: SparkSession, path_spec: str) -> Location:
    """Return the base path for other inputs: the input directory or the first file's parent."""
    first_path = _parse_paths(spark, path_spec)[0]
    return first_path if is_folder_of_inputs(first_path) else first_path.parent
