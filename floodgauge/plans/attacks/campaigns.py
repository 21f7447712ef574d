"""Attack campaigns, defined as connected components of the attack traffic graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, coalesce, col, count, count_if

from floodgauge.operators.components import connected_components
from floodgauge.operators.hot_keys import with_key_aggregates
from floodgauge.operators.reshape import inline_rows
from floodgauge.sources.collector import read_attacks
from floodgauge.sources.workspace import stored


def group_into_campaigns(attacks: DataFrame) -> DataFrame:
    """Return each host with its campaign ID (the component's minimum address) and campaign size."""
    edges = stored(attacks.select("source_address", "destination_address").distinct())
    endpoints = [
        {"node": col("source_address"), "is_source": True},
        {"node": col("destination_address"), "is_source": False},
    ]
    roles = (
        edges.select(inline_rows(endpoints))
        .groupBy("node")
        .agg(
            bool_or("is_source").alias("is_attacker"),
            bool_or(~col("is_source")).alias("is_victim"),
        )
    )
    members = roles.join(connected_components(edges), "node", "left").select(
        col("node").alias("address"),
        coalesce("component", "node").alias("campaign"),
        "is_attacker",
        "is_victim",
    )
    count_aggs = {
        "hosts": count("*"),
        "attackers": count_if("is_attacker"),
        "victims": count_if("is_victim"),
    }
    members_with_counts = with_key_aggregates(stored(members), ["campaign"], count_aggs)
    return members_with_counts.select("address", "campaign", *count_aggs)


def attack_campaigns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group attackers and victims into campaigns of hosts transitively linked by attack traffic."""
    return group_into_campaigns(read_attacks(spark, input_dir))
