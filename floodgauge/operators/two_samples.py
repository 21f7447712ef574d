"""Exact two-sample rank statistics comparing DDoS and legitimate traffic.

Each comparison returns one row per `variable` with `ddos_records`, `legit_records` and the
statistic, which is null if either class is empty. Rows are first aggregated to counts per distinct
value and then processed in range buckets (`run`). This avoids pairwise row comparisons and
processing an entire variable in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    greatest,
    least,
    try_divide,
    when,
)

from floodgauge.functions.arithmetic import quantize
from floodgauge.operators.joins import join_by_size
from floodgauge.operators.ordering import (
    with_range_buckets,
    repartition_by_range_bucket,
    running_sum,
    exclusive_running_sum,
)
from floodgauge.operators.reshape import (
    unpivot_variables,
    variable_name,
    add_missing_groups,
)
from floodgauge.sources.workspace import stored

_CLASS_COUNT_COLUMNS = ("ddos_records", "legit_records")


def _materialize_values(rows: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Materialize and unpivot the values so they are deterministic when used as shuffle keys.

    A floating-point sum recomputed after executor loss could round differently, causing the
    shuffle to duplicate or drop rows.
    """
    return unpivot_variables(
        stored(rows.select("is_ddos", *variables)), variables, "is_ddos"
    )


def _class_counts() -> list[Column]:
    is_ddos = col("is_ddos")
    return [
        count_if(is_ddos).alias("ddos_records"),
        count_if(~is_ddos).alias("legit_records"),
    ]


def _class_sums() -> list[Column]:
    return [F.sum(name).alias(name) for name in _CLASS_COUNT_COLUMNS]


def _partition_into_runs(value_counts: DataFrame) -> DataFrame:
    return repartition_by_range_bucket(
        with_range_buckets(value_counts, ["variable_no"], ["value"])
    )


def _within_run_window() -> WindowSpec:
    return Window.partitionBy("variable_no", "run").orderBy("value")


def _variable_window(order_col: str) -> WindowSpec:
    return Window.partitionBy("variable_no").orderBy(order_col)


def _aggregate_per_variable(
    bucket_stats: DataFrame, variables: Sequence[str], statistic: Column
) -> DataFrame:
    results = bucket_stats.groupBy(variable_name(variables)).agg(
        *_class_sums(), statistic
    )
    return add_missing_groups(results, "variable", variables).fillna(
        0, _CLASS_COUNT_COLUMNS
    )


def areas_under_curve(rows: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Compute ROC AUC per variable as `auc`: P(DDoS value > legitimate value) + P(tie) / 2."""
    ddos, legit = map(col, _CLASS_COUNT_COLUMNS)
    legit_before = exclusive_running_sum(legit, _variable_window("run")).cast("double")
    bucket_stats = (
        _partition_into_runs(
            _materialize_values(rows, variables)
            .groupBy("variable_no", "value")
            .agg(*_class_counts())
        )
        .withColumn(
            "wins",
            ddos * (exclusive_running_sum(legit, _within_run_window()) + legit / 2),
        )
        .groupBy("variable_no", "run")
        .agg(*_class_sums(), F.sum("wins").alias("wins"))
        .withColumn("wins", col("wins") + ddos * legit_before)
    )
    pair_count = F.sum(ddos).cast("double") * F.sum(legit)
    auc = try_divide(least(F.sum("wins"), pair_count), pair_count)
    return _aggregate_per_variable(bucket_stats, variables, auc.alias("auc"))


def _cdf_difference(ddos_count: Column, legit_count: Column) -> Column:
    """Return the DDoS CDF minus the legitimate CDF, given each class's cumulative count."""
    return try_divide(ddos_count, "all_ddos") - try_divide(legit_count, "all_legit")


def _build_search_grid(values: DataFrame) -> DataFrame:
    """Count values per grid cell and flag cells that may contain the maximum CDF difference."""
    ddos, legit = map(col, _CLASS_COUNT_COLUMNS)
    variable_window = Window.partitionBy("variable_no")
    ddos_before, legit_before = (
        exclusive_running_sum(name, _variable_window("cell"))
        for name in _CLASS_COUNT_COLUMNS
    )
    distance_bounds = {
        "at_end": F.abs(_cdf_difference(ddos_before + ddos, legit_before + legit)),
        "at_most": greatest(
            _cdf_difference(ddos_before + ddos, legit_before),
            -_cdf_difference(ddos_before, legit_before + legit),
        ),
    }
    return (
        values.groupBy("variable_no", "cell")
        .agg(*_class_counts(), F.max("value").alias("value"))
        .withColumns(
            {
                "all_ddos": F.sum(ddos).over(variable_window),
                "all_legit": F.sum(legit).over(variable_window),
            }
        )
        .withColumns(distance_bounds)
        .withColumn(
            "is_open",
            (col("at_most") > F.max("at_end").over(variable_window)).eqNullSafe(True),
        )
    )


def kolmogorov_smirnov(rows: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Compute the KS statistic as `distance`: the maximum absolute difference between class CDFs.

    Only the few grid cells that may contain the maximum are evaluated value by value. Every other
    cell is collapsed to a single value.
    """
    values = _materialize_values(rows, variables).withColumn(
        "cell", quantize(col("value"))
    )
    cell_key = ["variable_no", "cell"]
    grid = stored(_build_search_grid(values))
    candidates = join_by_size(values, grid.filter("is_open").select(cell_key), cell_key)
    counts = candidates.groupBy("variable_no", "value").agg(*_class_counts())
    counts = counts.union(grid.filter(~col("is_open")).select(counts.columns))

    class_totals = grid.select("variable_no", "all_ddos", "all_legit").distinct()
    cdf_offset = _cdf_difference(
        *(
            exclusive_running_sum(name, _variable_window("run"))
            for name in _CLASS_COUNT_COLUMNS
        )
    )
    bucket_stats = (
        _partition_into_runs(counts)
        .join(broadcast(class_totals), "variable_no")
        .withColumn(
            "gap",
            _cdf_difference(
                *(
                    running_sum(name, _within_run_window())
                    for name in _CLASS_COUNT_COLUMNS
                )
            ),
        )
        .groupBy(*class_totals.columns, "run")
        .agg(
            *_class_sums(), F.min("gap").alias("lowest"), F.max("gap").alias("highest")
        )
        .withColumn(
            "widest", greatest(cdf_offset + col("highest"), -cdf_offset - col("lowest"))
        )
    )
    distance = when(F.max("widest") > 1, 1.0).otherwise(F.max("widest"))
    return _aggregate_per_variable(bucket_stats, variables, distance.alias("distance"))
