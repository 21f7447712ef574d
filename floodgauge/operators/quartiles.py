"""Exact quartiles and IQR outlier fences, computed without sorting or shuffling the values.

Quartile k of n values is the value at zero-based index floor(k*n/4) in ascending order, with no
interpolation. It is found by iterative histogram refinement: the first pass counts values in
logarithmic buckets to locate each quartile, and later passes subdivide only those buckets until
each contains one distinct value. This takes two passes for millions of values and three or four
for trillions. Only bucket counts are shuffled, regardless of the distribution.

Throughout this module, `variables` are numeric columns that must not contain NaN; nulls are
ignored. `group_cols` must define a small, fixed number of groups.
"""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, explode, expr, floor, lit, when

from floodgauge.functions.arithmetic import gaussian_fit, quantize
from floodgauge.functions.conditions import any_of, lookup_group_summary
from floodgauge.operators.ordering import exclusive_running_sum
from floodgauge.operators.reshape import inline_rows, unpivot_variables, variable_name
from floodgauge.sources.workspace import create_local_dataframe

QUARTILES = (1, 2, 3)
IQR_MULTIPLIER = 1.5
SPLITS_PER_CELL = 65_536

# The JIT skips methods over 8,000 bytes, and each range predicate generates about 300 bytes.
_MAX_RANGES = 24

_STAT_COLUMNS = (
    "min_value",
    "q1",
    "q2",
    "q3",
    "max_value",
    "lower_fence",
    "upper_fence",
)


def compute_iqr_fences(q1: float, q3: float) -> tuple[float, float]:
    margin = IQR_MULTIPLIER * (q3 - q1)
    return q1 - margin, q3 + margin


def _count_buckets(
    values: DataFrame, group_cols: Sequence[str], bucket: Column
) -> DataFrame:
    """Compute count (`size`), bounds and preceding count (`before`) per group and bucket."""
    buckets = values.groupBy(*group_cols, bucket.alias("cell")).agg(
        count("*").alias("size"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    return buckets.withColumn(
        "before",
        exclusive_running_sum("size", Window.partitionBy(*group_cols).orderBy("cell")),
    )


def _filter_buckets_at_rank(buckets: DataFrame) -> DataFrame:
    """Keep the buckets containing `rank`, and make `rank` relative to the bucket start."""
    rebased_df = buckets.withColumn("rank", col("rank") - col("before")).drop(
        "cell", "before"
    )
    return rebased_df.filter((col("rank") >= 0) & (col("rank") < col("size")))


def _locate_quartile_buckets(
    values: DataFrame, series_cols: Sequence[str]
) -> DataFrame:
    """Return the initial bucket per series and quartile, with the series count, min and max."""
    series_window = Window.partitionBy(*series_cols)
    buckets = _count_buckets(values, series_cols, quantize(col("value"))).withColumns(
        {
            "n": F.sum("size").over(series_window),
            "min_value": F.min("low").over(series_window),
            "max_value": F.max("high").over(series_window),
        }
    )
    candidates = buckets.withColumn("quartile", explode(lit(list(QUARTILES))))
    return _filter_buckets_at_rank(
        candidates.withColumn("rank", expr("quartile * n div 4"))
    )


def _refine_quartile_buckets(
    values: DataFrame, buckets: DataFrame, series_cols: list[str], splits: int
) -> DataFrame:
    """Replace each bucket with the sub-bucket that contains its quartile."""
    value = col("value")
    low = col("low")
    high = col("high")
    in_range_df = values.join(broadcast(buckets), series_cols).filter(
        value.between(low, high)
    )
    split_index = floor((value - low) / (high - low) * splits)
    sub_bucket = when(col("size") <= splits, value).otherwise(split_index)
    group_cols = [
        name for name in buckets.columns if name not in ("size", "low", "high")
    ]
    return _filter_buckets_at_rank(
        _count_buckets(in_range_df, group_cols, sub_bucket)
    ).select(buckets.columns)


def _in_search_range(buckets: Sequence[Row], variables: Sequence[str]) -> Column:
    """Build a predicate matching all rows with a value in any bucket, allowing false positives.

    With many groups (e.g. folds), buckets are merged into one range per variable and quartile.
    """
    ranges = [(bucket.variable_no, bucket.low, bucket.high) for bucket in buckets]
    if len(ranges) > _MAX_RANGES:
        bounds_by_key = defaultdict(list)
        for bucket in buckets:
            bounds_by_key[bucket.variable_no, bucket.quartile] += [
                bucket.low,
                bucket.high,
            ]
        ranges = [
            (index, min(bounds), max(bounds))
            for (index, _), bounds in bounds_by_key.items()
        ]
    return any_of(
        col(variables[index]).between(low, high) for index, low, high in ranges
    )


def compute_exact_quartiles(
    df: DataFrame,
    variables: Sequence[str],
    group_cols: Sequence[str] = (),
    splits: int = SPLITS_PER_CELL,
) -> DataFrame:
    """Compute count `n`, min, max, quartiles and IQR fences per non-empty group and `variable`.

    Evaluates eagerly and scans `df` once per pass.
    """
    spark = df.sparkSession
    series_cols = [*group_cols, "variable_no"]
    initial_df = _locate_quartile_buckets(
        unpivot_variables(df, variables, *group_cols), series_cols
    )
    buckets = initial_df.collect()
    while pending := [bucket for bucket in buckets if bucket.low < bucket.high]:
        # Few rows fall in a pending bucket, so filter before unpivoting and joining.
        values = unpivot_variables(
            df.filter(_in_search_range(pending, variables)), variables, *group_cols
        )
        refined_df = _refine_quartile_buckets(
            values,
            create_local_dataframe(spark, pending, initial_df.schema),
            series_cols,
            splits,
        )
        buckets = [
            bucket for bucket in buckets if bucket not in pending
        ] + refined_df.collect()

    quartile_values = {
        (bucket[: len(series_cols)], bucket.quartile): bucket.low for bucket in buckets
    }
    results = []
    for series_key, bucket in {
        bucket[: len(series_cols)]: bucket for bucket in buckets
    }.items():
        q1, q2, q3 = (quartile_values[series_key, quartile] for quartile in QUARTILES)
        stats = (
            bucket.min_value,
            q1,
            q2,
            q3,
            bucket.max_value,
            *compute_iqr_fences(q1, q3),
        )
        results.append(
            (*series_key[:-1], variables[bucket.variable_no], bucket.n, *stats)
        )
    stat_cols = [col("low").alias(name) for name in _STAT_COLUMNS]
    template_df = initial_df.select(
        *group_cols, variable_name(variables), "n", *stat_cols
    )
    return create_local_dataframe(spark, results, template_df.schema)


def nullify_outliers(
    df: DataFrame,
    quartiles: DataFrame,
    variables: Sequence[str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Replace values with null unless they are strictly between their group's IQR fences."""
    fence_rows = quartiles.collect()

    def value_if_inlier(stats: Row) -> Column:
        value = col(stats.variable)
        return when((value > stats.lower_fence) & (value < stats.upper_fence), value)

    dtypes = dict(df.dtypes)
    return df.withColumns(
        {
            name: lookup_group_summary(
                fence_rows, name, group_cols, value_if_inlier
            ).cast(dtypes[name])
            for name in variables
        }
    )


def fit_trimmed_gaussians(
    df: DataFrame, variables: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Extend `compute_exact_quartiles` with the inlier count (`kept`), `mean` and `stddev`."""
    quartiles = compute_exact_quartiles(df, variables, group_cols)
    fit_aggs = [
        {"variable": name, "kept": count(name), **gaussian_fit(name)}
        for name in variables
    ]
    fits = (
        nullify_outliers(df, quartiles, variables, group_cols)
        .groupBy(*group_cols)
        .agg(inline_rows(fit_aggs))
    )
    return broadcast(quartiles).join(fits, [*group_cols, "variable"])
