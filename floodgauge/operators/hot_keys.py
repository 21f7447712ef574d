"""Skew-aware joins and aggregations that avoid shuffling a hot key's rows to a single task.

Hot keys are detected by sampling. Their rows use a broadcast join, while all other rows are
shuffled by key as usual. Both paths are exact, so sampling affects performance but never results.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, col, desc, xxhash64

from floodgauge.operators.reshape import alias_columns

HOT_ROWS_SETTING = "spark.floodgauge.hotKeyRows"
DEFAULT_HOT_ROWS = 20_000

# Limits the broadcast size. Any key beyond this limit accounts for under 1/10,000 of the rows.
MAX_HOT_KEYS = 10_000

# Expected number of sampled rows for a key exactly at the hot-key threshold.
_SAMPLES_PER_HOT_KEY = 100

Join = Callable[[DataFrame, DataFrame, list[str]], DataFrame]


def build_hot_key_predicate(rows: DataFrame, key: Sequence[str]) -> Column | None:
    """Return a predicate matching the most frequent keys, or None if no key is hot."""
    threshold = int(rows.sparkSession.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS)))
    sample_fraction = min(1.0, _SAMPLES_PER_HOT_KEY / threshold)
    key_hash = xxhash64(*key)
    hot_keys = (
        rows.sample(sample_fraction, seed=0)
        .groupBy(key_hash.alias("key_hash"))
        .count()
        .filter(col("count") >= threshold * sample_fraction)
        .orderBy(desc("count"))
        .take(MAX_HOT_KEYS)
    )
    return key_hash.isin([row.key_hash for row in hot_keys]) if hot_keys else None


def with_key_aggregates(
    rows: DataFrame, key: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    """Add per-key aggregate columns to every row. Keys must not be null.

    `rows` is evaluated more than once, so it should be a simple scan or be materialised first.
    """
    # Put the hash first so that the window's sort compares integers instead of address strings.
    key_window = Window.partitionBy("key_hash", *key)

    def with_window_aggregates(df: DataFrame) -> DataFrame:
        windowed = {
            name: aggregate.over(key_window) for name, aggregate in aggregates.items()
        }
        return (
            df.withColumn("key_hash", xxhash64(*key))
            .withColumns(windowed)
            .drop("key_hash")
        )

    is_hot = build_hot_key_predicate(rows, key)
    if is_hot is None:
        return with_window_aggregates(rows)
    hot_rows = rows.filter(is_hot)
    hot_aggs = hot_rows.groupBy(*key).agg(*alias_columns(aggregates))
    return with_window_aggregates(rows.filter(~is_hot)).unionByName(
        hot_rows.join(broadcast(hot_aggs), list(key))
    )


def plain_join(rows: DataFrame, lookup: DataFrame, key: list[str]) -> DataFrame:
    """Inner join on `key`, letting Spark choose the join strategy from size statistics."""
    return rows.join(lookup, key)


def join_lookup(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str], join: Join = plain_join
) -> DataFrame:
    """Inner join with a lookup table that has one row per key.

    Hot keys use a broadcast join; all other keys use `join`.
    """
    key = list(key)
    is_hot = build_hot_key_predicate(rows, key)
    if is_hot is None:
        return join(rows, lookup, key)
    joined_hot_rows = rows.filter(is_hot).join(broadcast(lookup.filter(is_hot)), key)
    return join(rows.filter(~is_hot), lookup, key).unionByName(joined_hot_rows)
