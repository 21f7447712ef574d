"""Per-class Gaussian fits for four record variables (outliers excluded) and two flow rates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, inline, lit, struct

from floodgauge.functions.arithmetic import gaussian_fit
from floodgauge.functions.features import measured_byte_rate
from floodgauge.functions.text import traffic_type
from floodgauge.operators.quartiles import fit_trimmed_gaussians
from floodgauge.operators.reshape import alias_columns
from floodgauge.plans.flows.rates import aggregate_flows
from floodgauge.schema import FLOW_VARIABLES, MEASURES, RECORD_VARIABLES
from floodgauge.sources.captures import materialize_captures, read_captures
from floodgauge.sources.versioned import publish

# A series is the values of one variable in one class.
SERIES_KEY = ("traffic_type", "variable")
CLASS_KEY = ("is_ddos",)

# Input columns required for the record variables and the class label.
VARIABLE_INPUTS = (*CLASS_KEY, *MEASURES, "rate")

_PRINTED_STATS = (
    "min_value",
    "lower_fence",
    "q1",
    "q2",
    "q3",
    "upper_fence",
    "max_value",
)


def with_class_names(df: DataFrame) -> DataFrame:
    return df.select(traffic_type(), "*").drop("is_ddos")


def fit_record_gaussians(records: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute exact quartiles, IQR fences and a trimmed Gaussian per group and record variable."""
    return fit_trimmed_gaussians(
        records.withColumns(measured_byte_rate()), RECORD_VARIABLES, group_cols
    )


def flow_rate_fits() -> Column:
    """Return an aggregate expression that fits one Gaussian per flow rate, ignoring null rates."""
    fits = (
        {"variable": lit(name), "flows": count(name), **gaussian_fit(name)}
        for name in FLOW_VARIABLES
    )
    return array(*(struct(*alias_columns(fit)) for fit in fits))


def fit_flow_gaussians(flows: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Fit a Gaussian per group and flow rate, weighting flows equally and including outliers."""
    return (
        flows.groupBy(*group_cols)
        .agg(inline(flow_rate_fits()))
        .filter(col("flows") > 0)
    )


def fit_records(records: DataFrame) -> DataFrame:
    return with_class_names(fit_record_gaussians(records, CLASS_KEY))


def fit_flows(flows: DataFrame) -> DataFrame:
    return with_class_names(fit_flow_gaussians(flows, CLASS_KEY))


def fit_features(records: DataFrame) -> DataFrame:
    """Return the `mean` and `stddev` of all six features in both classes."""
    columns = (*SERIES_KEY, "mean", "stddev")
    flow_fits = fit_flows(aggregate_flows(records)).select(*columns)
    return fit_records(records).select(*columns).unionByName(flow_fits)


def flow_rate_distributions(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish Gaussian fits of the packet and byte rates of DDoS and legitimate capture flows."""
    fits = fit_flows(aggregate_flows(read_captures(spark, input_dir)))
    return publish(fits, "flow_rate_distributions", output_dir)


def record_distributions(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish trimmed Gaussian fits of capture records and print exact quartiles and IQR fences."""
    records = materialize_captures(spark, input_dir, VARIABLE_INPUTS)
    fits = publish(fit_records(records), "record_distributions", output_dir)
    for fit in sorted(fits.collect()):
        stats = ", ".join(f"{name} {fit[name]:g}" for name in _PRINTED_STATS)
        print(f"{fit.traffic_type} {fit.variable}: {stats}")
    return fits
