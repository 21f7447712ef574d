"""SparkSession setup for the CLI. Library functions work with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Recording a Python call site for every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative and streaming jobs reuse more plans than the default 100-entry codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def create_session(
    name: str = "floodgauge", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session. Master, memory and partitions come from spark-submit or `settings`."""
    merged_settings = {**DEFAULT_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(name).config(map=merged_settings).getOrCreate()
