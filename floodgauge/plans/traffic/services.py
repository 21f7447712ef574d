"""Attacked services, named from the port catalogue.

Records are counted per service before any join, so a flooded port is one row. What is matched has
at most one row per catalogue line, which is why windows over all of it are safe at any size of
capture.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    desc,
    format_string,
    isnotnull,
    lit,
    max_by,
    row_number,
    when,
)

from floodgauge.functions.arithmetic import percent
from floodgauge.functions.text import (
    pad_right,
    format_rounded_percent,
    service_name,
    format_truncated_percent,
)
from floodgauge.operators.hot_keys import Join, plain_join
from floodgauge.operators.reshape import inline_rows
from floodgauge.schema import SERVICE_KEY
from floodgauge.sources.captures import read_captures
from floodgauge.sources.catalog import read_catalog
from floodgauge.sources.collector import read_records
from floodgauge.sources.versioned import publish
from floodgauge.sources.workspace import materialize_summary, stored

TOP_SERVICES = 2
OTHER_RANK = TOP_SERVICES + 1

# Header of the services text table. Cell widths below must match its column widths.
TABLE_HEADER = (
    "| Service  | Description | Total records | Percentage |\n"
    "|----------|-------------|---------------|------------|"
)


def count_attacks_per_service(records: DataFrame) -> DataFrame:
    return (
        records.filter("is_ddos").groupBy(*SERVICE_KEY).agg(count("*").alias("records"))
    )


def _with_service_key(catalog: DataFrame) -> DataFrame:
    return catalog.withColumnRenamed("port", "destination_port")


def get_latest_descriptions(catalog: DataFrame) -> DataFrame:
    """Deduplicate the catalogue by service, keeping the description from the last line."""
    latest_description = max_by("description", "line_no").alias("description")
    return _with_service_key(catalog).groupBy(*SERVICE_KEY).agg(latest_description)


def rank_services(
    records: DataFrame, catalog: DataFrame, join: Join = plain_join
) -> DataFrame:
    """Rank services by descending DDoS record count, with one row per matching catalogue line.

    Services missing from the catalogue are dropped, and those listed twice are counted twice.
    """
    matched = join(
        count_attacks_per_service(records),
        _with_service_key(catalog),
        list(SERVICE_KEY),
    )
    rank_window = Window.orderBy(
        desc("records"), desc("description"), *SERVICE_KEY, "line_no"
    )
    total_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return matched.select(
        "line_no",
        row_number().over(rank_window).cast("bigint").alias("place"),
        *SERVICE_KEY,
        "description",
        "records",
        F.sum("records").over(total_window).alias("matched_total"),
    ).withColumn("percent", percent("records", "matched_total"))


def get_top_services(ranking: DataFrame) -> DataFrame:
    """Return the top two services and an 'other' row for the rest, even if its count is zero."""
    is_top = col("place") <= TOP_SERVICES
    # Every ranked row contributes to 'other' (top services add 0), so that row is never missing.
    buckets = [
        {
            "place": when(is_top, col("place").cast("int")),
            "service": service_name(),
            "description": col("description"),
            "records": col("records"),
        },
        {
            "place": OTHER_RANK,
            "service": "other",
            "description": "other",
            "records": when(is_top, 0).otherwise(col("records")),
        },
    ]
    share = percent(F.sum("records"), F.max("matched_total"))
    top_title = format_string(
        "%s (%s)", "service", format_rounded_percent(col("percent"), 2)
    )
    title = when(is_top, top_title).otherwise(col("service"))
    return (
        ranking.select("matched_total", inline_rows(buckets))
        .filter(isnotnull("place"))
        .groupBy("place", "service", "description")
        .agg(F.sum("records").alias("records"), share.alias("percent"))
        .withColumn("label", concat_ws(" - ", title, "description"))
    )


def with_display_names(top_services: DataFrame) -> DataFrame:
    """Relabel the 'other' row with the display names used in tables and the dashboard."""
    is_other = col("place") == OTHER_RANK
    labels = {"service": "Other", "description": "N/A"}
    return top_services.withColumns(
        {
            column: when(is_other, labels[column]).otherwise(col(column))
            for column in labels
        }
    )


def format_table_lines(top_services: DataFrame) -> DataFrame:
    """Format the top services as padded table rows. Percentages are truncated, not rounded."""
    share = col("percent")
    other_percent = when(col("place") == OTHER_RANK, format_truncated_percent(share, 4))
    other_service = when(col("place") == OTHER_RANK, pad_right(col("service"), 8))
    line = format_string(
        "| %s | %s | %s | %s |",
        other_service.otherwise(col("service")),
        pad_right(col("description"), 11),
        pad_right(col("records").cast("string"), 13),
        pad_right(other_percent.otherwise(format_truncated_percent(share, 5)), 10),
    )
    return with_display_names(top_services).select("place", line.alias("table_line"))


def compute_port_shares(ranking: DataFrame) -> DataFrame:
    """Aggregate a ranking by port. Ports with conflicting descriptions get the description '*'."""
    has_single_description = F.min("description") == F.max("description")
    return ranking.groupBy("destination_port").agg(
        F.sum("records").alias("records"),
        percent(F.sum("records"), F.max("matched_total")).alias("percent_of_total"),
        when(has_single_description, F.min("description"))
        .otherwise("*")
        .alias("description"),
    )


def add_service_descriptions(records: DataFrame, catalog: DataFrame) -> DataFrame:
    enriched = count_attacks_per_service(records).join(
        get_latest_descriptions(catalog), list(SERVICE_KEY)
    )
    return enriched.select(*SERVICE_KEY, "description", "records")


def find_unlisted_services(records: DataFrame, catalog: DataFrame) -> DataFrame:
    attack_counts = stored(count_attacks_per_service(records))
    listed_services = _with_service_key(catalog)
    total_attacks = attack_counts.agg(F.sum("records")).scalar()
    listed_ports = listed_services.select(
        "destination_port", lit(True).alias("port_listed")
    ).distinct()
    return (
        attack_counts.join(listed_services, list(SERVICE_KEY), "left_anti")
        .join(listed_ports, "destination_port", "left")
        .select(
            *SERVICE_KEY,
            "records",
            percent("records", total_attacks).alias("percent_of_ddos"),
            isnotnull("port_listed").alias("port_listed"),
        )
    )


def attacked_services_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write the top two attacked services in the captures and an 'other' row, with chart labels."""
    ranking = rank_services(
        read_captures(spark, input_dir), read_catalog(spark, input_dir, strict)
    )
    return publish(get_top_services(ranking), "attacked_services", output_dir)


def attacked_services_ranking(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank the attacked services in the collector's records, with one row per catalogue entry."""
    return rank_services(read_records(spark, input_dir), read_catalog(spark, input_dir))


def attacked_services_lookup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Look up a single description per attacked service, so records are not double-counted."""
    return add_service_descriptions(
        read_records(spark, input_dir), read_catalog(spark, input_dir)
    )


def unlisted_attacked_services(spark: SparkSession, input_dir: str) -> DataFrame:
    """List attacked services missing from the catalogue and therefore from the service reports."""
    return find_unlisted_services(
        read_records(spark, input_dir), read_catalog(spark, input_dir)
    )


def services_text_table(spark: SparkSession, input_dir: str) -> DataFrame:
    """Print the top two attacked services and an 'other' row as a text table."""
    lines = materialize_summary(
        format_table_lines(
            get_top_services(attacked_services_ranking(spark, input_dir))
        )
    )
    print(TABLE_HEADER, *(row.table_line for row in sorted(lines.collect())), sep="\n")
    return lines


def attacked_port_shares(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each attacked port's share of the matched attack records, across protocols."""
    return compute_port_shares(attacked_services_ranking(spark, input_dir))
