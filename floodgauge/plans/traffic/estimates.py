"""Approximate counts that keep shuffle size small regardless of source cardinality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline

from floodgauge.functions.text import service_name
from floodgauge.operators import sketches
from floodgauge.operators.reshape import inline_rows
from floodgauge.schema import FLOW_KEY
from floodgauge.sources.collector import read_attacks, read_records

HEAVY_HITTER_THRESHOLD = 0.005


def estimate_attackers(attacks: DataFrame) -> DataFrame:
    metrics = {
        "records": sketches.row_count(),
        "sources": sketches.distinct_count("source_address"),
        "flows": sketches.distinct_count(*FLOW_KEY),
    }
    return sketches.estimate(attacks, ["destination_address"], metrics)


def find_heavy_hitters(
    records: DataFrame, share: float = HEAVY_HITTER_THRESHOLD
) -> DataFrame:
    """Return every source, destination and service with at least `share` of the records.

    Items below the threshold by less than twice the sketch's error may appear as false positives.
    """
    error = sketches.ITEM_COUNT_ERROR
    if share <= 3 * error:
        raise ValueError(f"a share of {share} is too small for the sketch to tell")
    items = [
        {"kind": "source", "item": col("source_address")},
        {"kind": "destination", "item": col("destination_address")},
        {"kind": "service", "item": service_name()},
    ]
    top_items = sketches.frequent_items(
        col("item"), most_items=int(1 / (share - 2 * error)) + 1
    )
    metrics = {"all": sketches.row_count(), "top": top_items}
    return (
        sketches.estimate(records.select(inline_rows(items)), ["kind"], metrics)
        .select("kind", "all", inline("top"))
        .filter(col("count") >= (share - error) * col("all"))
        .select("kind", "item", col("count").alias("estimated_records"))
    )


def approx_distinct_attackers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the number of distinct sources and flows attacking each host."""
    return estimate_attackers(read_attacks(spark, input_dir))


def approx_heavy_hitters(
    spark: SparkSession, input_dir: str, share: float = HEAVY_HITTER_THRESHOLD
) -> DataFrame:
    """Find the sources, destinations and services that account for a large share of all records."""
    return find_heavy_hitters(read_records(spark, input_dir), share)
