"""The port catalogue: lines of port, protocol and description, separated by commas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    isnotnull,
    isnull,
    lower,
    split,
    struct,
    when,
)

from floodgauge.functions.parsing import leading_field, parse_integer, unquoted_field
from floodgauge.sources.files import Location
from floodgauge.sources.inputs import resolve_base_folder
from floodgauge.sources.text_lines import read_text_lines

CATALOG_TABLE = "port_lines.parquet"
CATALOG_FILE = "ports.csv"


class MalformedCatalogError(ValueError):
    """Raised in strict mode when the catalogue contains a malformed line."""


def find_catalog(spark: SparkSession, input_dir: str) -> Location | None:
    """Locate the catalogue's Parquet table, falling back to the CSV file, or return None."""
    folder = resolve_base_folder(spark, input_dir)
    candidates = (folder / name for name in (CATALOG_TABLE, CATALOG_FILE))
    return next((candidate for candidate in candidates if candidate.exists()), None)


def copy_catalog(input_dir: str, target: Location) -> None:
    """Copy the input catalogue to a directory of derived captures, unless it already has one."""
    catalog = find_catalog(target.spark, input_dir)
    if catalog and not find_catalog(target.spark, str(target)):
        catalog.copy_to(target / catalog.name)


def read_catalog_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the raw catalogue into a DataFrame with columns `line_no` and `line`."""
    catalog = find_catalog(spark, input_dir)
    if catalog is None:
        raise FileNotFoundError(f"no port catalogue in {input_dir}")
    if catalog.name == CATALOG_TABLE:
        return spark.read.schema("line_no bigint, line string").parquet(str(catalog))
    return read_text_lines(spark, [catalog]).select(
        col("line_id").alias("line_no"), "line"
    )


def _parse(lines: DataFrame) -> DataFrame:
    """Parse port, protocol and description, and add a rejection `reason` for malformed lines."""
    fields = {
        "port": parse_integer(unquoted_field("pieces", 0)),
        "protocol": lower(unquoted_field("pieces", 1)),
        "description": leading_field(unquoted_field("pieces", 2), ","),
    }
    entry = struct(*(value.alias(name) for name, value in fields.items()))
    reason = when(isnull("port"), "port").when(isnull("description"), "short")
    return (
        lines.withColumn("pieces", split("line", ",", 3))
        .select("line_no", "line", inline(array(entry)))
        .withColumn("reason", reason)
    )


def parse_catalog_entries(lines: DataFrame) -> DataFrame:
    """Parse the well-formed lines. A description ends at its first comma, even inside quotes."""
    entries = _parse(lines).filter(isnull("reason"))
    return entries.select("line_no", "port", "protocol", "description")


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return malformed lines with a `reason`: 'port' (invalid port) or 'short' (no description)."""
    return _parse(lines).filter(isnotnull("reason")).select("line_no", "line", "reason")


def read_catalog(
    spark: SparkSession, input_dir: str, strict: bool = False
) -> DataFrame:
    """Read the catalogue entries. Malformed lines are dropped, or raise an error if `strict`."""
    lines = read_catalog_lines(spark, input_dir)
    if strict:
        count, first_line_no = (
            find_malformed_lines(lines).agg(F.count("*"), F.min("line_no")).first()
        )
        if count:
            raise MalformedCatalogError(
                f"{count} malformed lines, the first is line {first_line_no}"
            )
    return parse_catalog_entries(lines)
