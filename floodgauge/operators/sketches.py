"""Approximate aggregations using fixed-size, mergeable sketches.

Each task builds its own sketch, which can reach a few hundred kilobytes. Sketches are merged in
two stages so that no single task has to merge the output of potentially a million others.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

_FIRST_LEVEL_MERGE_GROUPS = 1024

# The theta sketch is exact up to 2^13 distinct values, with about 1.1% error beyond that.
_LG_NOMINAL_ENTRIES = 13

# A KLL sketch of this size has a normalized rank error of at most 0.04% at 99% confidence.
_QUANTILE_SKETCH_SIZE = 8192

# For N rows, a frequent-items sketch with M counters has a count error of at most 3.5 * N / M.
_MAX_ITEMS_TRACKED = 12_000
ITEM_COUNT_ERROR = 3.5 / _MAX_ITEMS_TRACKED


class Sketch(NamedTuple):
    """A partial aggregate expression and the function that merges its results."""

    build: Column
    merge: Callable[[Column], Column]


def row_count() -> Sketch:
    return Sketch(count("*"), F.sum)


def distinct_count(*columns: str) -> Sketch:
    """Estimate the distinct count from the smallest hashes, unaffected by order or duplicates."""
    return Sketch(
        theta_sketch_agg(xxhash64(*columns), _LG_NOMINAL_ENTRIES),
        lambda partials: theta_sketch_estimate(
            theta_union_agg(partials, _LG_NOMINAL_ENTRIES)
        ),
    )


def quantiles(value: Column, probabilities: Sequence[float]) -> Sketch:
    """Estimate quantiles of a double column as an array with one input value per probability."""

    def merge(partials: Column) -> Column:
        merged = kll_merge_agg_double(partials, _QUANTILE_SKETCH_SIZE)
        return kll_sketch_get_quantile_double(merged, lit(list(probabilities)))

    return Sketch(kll_sketch_agg_double(value, _QUANTILE_SKETCH_SIZE), merge)


def frequent_items(item: Column, most_items: int) -> Sketch:
    """Estimate the most frequent items as an array of (`item`, `count`) structs."""

    def merge(partials: Column) -> Column:
        merged = call_function(
            "approx_top_k_combine", partials, lit(_MAX_ITEMS_TRACKED)
        )
        return call_function("approx_top_k_estimate", merged, lit(most_items))

    return Sketch(
        call_function("approx_top_k_accumulate", item, lit(_MAX_ITEMS_TRACKED)), merge
    )


def estimate(
    df: DataFrame, group_cols: Sequence[str], sketches: Mapping[str, Sketch]
) -> DataFrame:
    """Return one row per group with a column for each sketch's estimate."""
    partials_df = (
        df.withColumn("merge_group", spark_partition_id() % _FIRST_LEVEL_MERGE_GROUPS)
        .groupBy(*group_cols, "merge_group")
        .agg(*(sketch.build.alias(name) for name, sketch in sketches.items()))
    )
    merge_aggs = [
        sketch.merge(col(name)).alias(name) for name, sketch in sketches.items()
    ]
    return partials_df.groupBy(*group_cols).agg(*merge_aggs)
