"""Order-dependent operations on groups too large for a single task.

Each group's sorted rows are split into consecutive *range buckets*, one per range partition,
identified by the `run` column. Callers process each bucket independently and then combine the
per-bucket summary rows. A group has at most one summary row per partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from floodgauge.operators.hot_keys import build_hot_key_predicate
from floodgauge.sources.workspace import stored

# Sentinel `run` value for groups that are not split into buckets.
WHOLE_GROUP = -1


def running_sum(column: Column | str, window: WindowSpec) -> Column:
    """Return the cumulative sum over an ordered window, including the current row."""
    return F.sum(column).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def exclusive_running_sum(column: Column | str, window: WindowSpec) -> Column:
    """Return the cumulative sum excluding the current row, or 0 for the first row."""
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return coalesce(F.sum(column).over(preceding_window), lit(0))


def with_range_buckets(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add `run`, a range bucket ID that is non-decreasing in each group's sort order.

    Range boundaries are sampled, so use the result only once in a plan or materialize it.
    """
    return df.repartitionByRange(*group_cols, *order_cols).withColumn(
        "run", spark_partition_id()
    )


def repartition_by_range_bucket(bucketed_df: DataFrame) -> DataFrame:
    """Repartition by bucket ID for windowing. Hashing so few large buckets would cause skew."""
    num_partitions = int(
        bucketed_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return bucketed_df.repartitionById(num_partitions, "run")


def range_bucket_hot_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    reusable: bool = False,
) -> DataFrame:
    """Apply `with_range_buckets` to hot groups only, so small groups avoid the shuffle.

    If `reusable` is set, hot groups are materialized to keep boundaries stable across passes.
    """
    is_hot = build_hot_key_predicate(df, group_cols)
    unsplit_df = df.withColumn("run", lit(WHOLE_GROUP))
    if is_hot is None:
        return unsplit_df
    bucketed_df = with_range_buckets(df.filter(is_hot), group_cols, order_cols)
    return unsplit_df.filter(~is_hot).unionByName(
        stored(bucketed_df) if reusable else bucketed_df
    )


def with_ranks(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add a zero-based `rank` within each group and `group_size`, using a single shuffle.

    Requires a small number of groups and no ties on `order_cols`.
    """
    indexed_df = stored(
        with_range_buckets(df, group_cols, order_cols)
        .sortWithinPartitions(*group_cols, *order_cols)
        .withColumn("position", monotonically_increasing_id())
    )
    bucket_stats = indexed_df.groupBy(*group_cols, "run").agg(
        count("*").alias("size"), F.min("position").alias("first_position")
    )
    group_window = Window.partitionBy(*group_cols)
    # Small enough to broadcast: at most one row per partition plus one per group.
    offsets = bucket_stats.select(
        *group_cols,
        "run",
        (
            exclusive_running_sum("size", group_window.orderBy("run"))
            - col("first_position")
        ).alias("shift"),
        F.sum("size").over(group_window).alias("group_size"),
    )
    return indexed_df.join(broadcast(offsets), [*group_cols, "run"]).select(
        *df.columns, (col("position") + col("shift")).alias("rank"), "group_size"
    )


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top `n` rows per group, ranked by `place`. Tasks prune rows before the shuffle."""
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*order_cols)
    )
    return df.withColumn("place", row_number).filter(col("place") <= n)
