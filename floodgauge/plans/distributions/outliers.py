"""Outlier removal using per-class interquartile range (IQR) fences."""

from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if

from floodgauge.functions.arithmetic import gaussian_fit
from floodgauge.functions.conditions import any_of
from floodgauge.functions.features import measured_byte_rate
from floodgauge.operators.ordering import with_ranks
from floodgauge.operators.quartiles import (
    compute_exact_quartiles,
    compute_iqr_fences,
    nullify_outliers,
)
from floodgauge.operators.reshape import alias_columns, unpivot_variables
from floodgauge.plans.distributions.fits import CLASS_KEY, SERIES_KEY
from floodgauge.schema import DDOS, LEGIT, RECORD_VARIABLES
from floodgauge.sources.collector import read_records
from floodgauge.sources.workspace import (
    cached,
    create_local_dataframe,
    materialize_summary,
)

MAX_TRIM_ITERATIONS = 10


def nullify_record_outliers(records: DataFrame) -> DataFrame:
    """Return each record's four variables, nulling values outside the IQR fences of its class."""
    df = records.withColumns(measured_byte_rate()).select(
        "record_id", *CLASS_KEY, *RECORD_VARIABLES
    )
    quartiles = compute_exact_quartiles(df, RECORD_VARIABLES, CLASS_KEY)
    return nullify_outliers(df, quartiles, RECORD_VARIABLES, CLASS_KEY)


class _RankRange(NamedTuple):
    """The half-open range of ranks `[first, end)` that remain in a series after trimming."""

    first: int
    end: int
    trims: int = 0

    def quartile_ranks(self) -> list[int]:
        return [self.first + k * (self.end - self.first) // 4 for k in (1, 3)]


def _matches_series_condition(conditions: dict[int, Column]) -> Column:
    """Return a predicate that tests each row against the condition for its series."""
    return any_of(
        (col("series") == series) & condition
        for series, condition in conditions.items()
    )


def _trim_once(
    ranked: DataFrame, active_ranges: dict[int, _RankRange]
) -> dict[int, _RankRange]:
    """Run one trim and return new ranges for series that had some, but not all, values removed."""
    rank, value = col("rank"), col("value")
    quartile_filters = {
        series: rank.isin(bounds.quartile_ranks())
        for series, bounds in active_ranges.items()
    }
    quartiles = ranked.filter(_matches_series_condition(quartile_filters)).collect()
    value_by_rank = {(row.series, row.rank): row.value for row in quartiles}

    low_filters, high_filters = {}, {}
    for series, bounds in active_ranges.items():
        lower, upper = compute_iqr_fences(
            *(value_by_rank[series, index] for index in bounds.quartile_ranks())
        )
        low_filters[series] = (rank >= bounds.first) & (value <= lower)
        high_filters[series] = (rank < bounds.end) & (value >= upper)
    is_low = _matches_series_condition(low_filters)
    is_high = _matches_series_condition(high_filters)
    outliers = ranked.filter(is_low | is_high).groupBy("series")

    trimmed_ranges = {}
    for series, low_count, high_count in outliers.agg(
        count_if(is_low), count_if(is_high)
    ).collect():
        first, end, trims = active_ranges[series]
        if first + low_count < end - high_count:
            trimmed_ranges[series] = _RankRange(
                first + low_count, end - high_count, trims + 1
            )
    return trimmed_ranges


def trim_outliers_iteratively(
    records: DataFrame, max_iterations: int = MAX_TRIM_ITERATIONS
) -> DataFrame:
    """Summarise each series after trimming converges, would empty it or reaches `max_iterations`.

    The values are ranked once. Each iteration then only looks up two ranks and counts the two
    tails. Because the cached values are sorted, Spark prunes all batches that contain neither.
    """
    series_keys = list(product((LEGIT, DDOS), RECORD_VARIABLES))
    series_id = col("is_ddos").cast("int") * len(RECORD_VARIABLES) + col("variable_no")
    df = records.withColumns(measured_byte_rate())
    values = unpivot_variables(df, RECORD_VARIABLES, "is_ddos", "record_id")
    values = values.select(series_id.alias("series"), "value", "record_id")

    with cached(
        with_ranks(values, ["series"], ["value", "record_id"]).drop("record_id")
    ) as ranked:
        first_rows = ranked.filter(col("rank") == 0).collect()
        rank_ranges = active_ranges = {
            row.series: _RankRange(0, row.group_size) for row in first_rows
        }
        for _ in range(max_iterations):
            if active_ranges:
                active_ranges = _trim_once(ranked, active_ranges)
                rank_ranges = rank_ranges | active_ranges

        ranges_df = create_local_dataframe(
            records.sparkSession,
            [
                (series, *series_keys[series], *bounds)
                for series, bounds in rank_ranges.items()
            ],
            "series int, traffic_type string, variable string, first long, end long, rounds int",
        )
        retained = ranked.join(broadcast(ranges_df), "series")
        retained = retained.filter(
            (col("rank") >= col("first")) & (col("rank") < col("end"))
        )
        summary = retained.groupBy(
            *SERIES_KEY, col("group_size").alias("n"), "rounds"
        ).agg(
            count("*").alias("kept"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            *alias_columns(gaussian_fit("value")),
        )
        return materialize_summary(summary)


def record_outlier_cleaning(spark: SparkSession, input_dir: str) -> DataFrame:
    """Replace record values outside the IQR fences of their class with null."""
    return nullify_record_outliers(read_records(spark, input_dir))


def iterated_outlier_trim(
    spark: SparkSession, input_dir: str, max_iterations: int = MAX_TRIM_ITERATIONS
) -> DataFrame:
    """Repeat IQR trimming until convergence to produce fits that are robust to heavy tails."""
    return trim_outliers_iteratively(read_records(spark, input_dir), max_iterations)
