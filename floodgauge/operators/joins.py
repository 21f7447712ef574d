"""Inner join strategies for lookup tables. All strategies return the same rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, octet_length, struct, to_json

from floodgauge.operators.hot_keys import Join, join_lookup
from floodgauge.sources.workspace import stored

BROADCAST_BYTES_SETTING = "spark.floodgauge.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def broadcast_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def fits_broadcast(lookup: DataFrame) -> bool:
    """Return whether the lookup's JSON-serialized size is within the broadcast limit."""
    size_bytes = lookup.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0]
    return (size_bytes or 0) <= broadcast_limit(lookup.sparkSession)


def join_by_size(rows: DataFrame, lookup: DataFrame, key: Sequence[str]) -> DataFrame:
    """Materialize and broadcast join the lookup. If it is too large, broadcast only hot keys."""
    lookup = stored(lookup)
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), list(key))
    return join_lookup(rows, lookup, key)


def default_partition_count(rows: DataFrame) -> int:
    """Return the default partition count: two per cluster core."""
    return 2 * rows.sparkSession.sparkContext.defaultParallelism


def shuffle_join(rows: DataFrame, lookup: DataFrame, key: list[str]) -> DataFrame:
    return rows.join(lookup.hint("merge"), key)


def broadcast_join(
    rows: DataFrame, lookup: DataFrame, key: list[str], known_to_fit: bool = False
) -> DataFrame:
    """Broadcast join the lookup, falling back to a shuffle join if it is too large."""
    if known_to_fit or fits_broadcast(lookup):
        return rows.join(broadcast(lookup), key)
    return shuffle_join(rows, lookup, key)


def partitioned_join(rows: DataFrame, lookup: DataFrame, key: list[str]) -> DataFrame:
    """Hash-partition the large side on the join key before joining."""
    return shuffle_join(
        rows.repartition(default_partition_count(rows), *key), lookup, key
    )


def copartitioned_join(rows: DataFrame, lookup: DataFrame, key: list[str]) -> DataFrame:
    """Co-partition both sides on the join key before joining."""
    return partitioned_join(
        rows, lookup.repartition(default_partition_count(rows), *key), key
    )


JOIN_STRATEGIES: dict[str, Join] = {
    join.__name__: join
    for join in (shuffle_join, broadcast_join, partitioned_join, copartitioned_join)
}
