"""Density curves and goodness-of-fit checks for the fitted Gaussians."""

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    sequence,
    when,
)

from floodgauge.functions.arithmetic import gaussian_density
from floodgauge.functions.conditions import lookup_group_summary
from floodgauge.functions.features import measured_byte_rate
from floodgauge.functions.text import traffic_type
from floodgauge.operators.reshape import inline_rows, unpivot_variables, variable_name
from floodgauge.plans.distributions.fits import (
    CLASS_KEY,
    SERIES_KEY,
    VARIABLE_INPUTS,
    fit_features,
    fit_record_gaussians,
)
from floodgauge.schema import RECORD_VARIABLES
from floodgauge.sources.captures import materialize_captures

CURVE_STEPS = 100

# Gaussian probability mass per one-standard-deviation band; the outer bands cover the tails.
EXPECTED_SHARES = {
    -4: 0.00135,
    -3: 0.0214,
    -2: 0.135905,
    -1: 0.341345,
    0: 0.341345,
    1: 0.135905,
    2: 0.0214,
    3: 0.00135,
}


def compute_curve_points(
    fits: DataFrame, start: float = 0.0, step: float | None = None
) -> DataFrame:
    """Return 101 density points per fit with positive stddev, by default up to mean + 3 stddev."""
    mean = col("mean")
    stddev = col("stddev")
    point_no = col("point_no")
    offset = (
        point_no * (mean + 3 * stddev - start) / CURVE_STEPS
        if step is None
        else point_no * step
    )
    x = (start + offset).cast("double")
    return (
        fits.filter(stddev > 0)
        .withColumn("point_no", explode(sequence(lit(0), lit(CURVE_STEPS))))
        .select(
            *SERIES_KEY,
            point_no,
            x.alias("x"),
            gaussian_density(x, mean, stddev).alias("density")
        )
    )


def _stddev_band(fit: Row) -> Column:
    band = floor((col(fit.variable) - fit.mean) / fit.stddev)
    min_band = min(EXPECTED_SHARES)
    max_band = max(EXPECTED_SHARES)
    clamped = when(band < min_band, min_band).when(band > max_band, max_band)
    return clamped.otherwise(band)


def count_stddev_bands(records: DataFrame) -> DataFrame:
    """Build a z-score histogram of all values in each series, using its fitted mean and stddev."""
    fits = fit_record_gaussians(records, CLASS_KEY).filter(col("stddev") > 0).collect()
    bands = {
        name: lookup_group_summary(fits, name, CLASS_KEY, _stddev_band)
        for name in RECORD_VARIABLES
    }
    binned = records.withColumns(measured_byte_rate()).withColumns(bands)
    histogram = [
        {
            "band": band,
            "observed": count_if(col("value") == band),
            "expected_share": expected,
        }
        for band, expected in EXPECTED_SHARES.items()
    ]
    per_series = unpivot_variables(binned, RECORD_VARIABLES, *CLASS_KEY).groupBy(
        *CLASS_KEY, "variable_no"
    )
    return per_series.agg(count("*").alias("n"), inline_rows(histogram)).select(
        traffic_type(),
        variable_name(RECORD_VARIABLES),
        "band",
        "observed",
        (col("observed") / col("n")).alias("observed_share"),
        "expected_share",
    )


def gaussian_curves(
    spark: SparkSession, input_dir: str, start: float = 0.0, step: float | None = None
) -> DataFrame:
    """Return points for plotting the twelve Gaussian curves fitted to the captures."""
    return compute_curve_points(
        fit_features(materialize_captures(spark, input_dir)), start, step
    )


def gaussian_fit_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each record variable's histogram with that of its fitted Gaussian."""
    return count_stddev_bands(materialize_captures(spark, input_dir, VARIABLE_INPUTS))
