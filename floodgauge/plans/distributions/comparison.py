"""Pairwise correlation and class separability of the detector's features."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    covar_pop,
    greatest,
    lit,
    stddev_pop,
    try_divide,
    when,
)

from floodgauge.operators.reshape import inline_rows
from floodgauge.operators.two_samples import kolmogorov_smirnov
from floodgauge.plans.flows.rates import get_scorable_features
from floodgauge.schema import FEATURES
from floodgauge.sources.collector import read_records


def _safe_corr(col_a: str, col_b: str) -> Column:
    """Return the Pearson correlation, or null for a constant column, where `F.corr` would raise."""
    has_variance = (F.min(col_a) < F.max(col_a)) & (F.min(col_b) < F.max(col_b))
    corr = try_divide(covar_pop(col_a, col_b), stddev_pop(col_a) * stddev_pop(col_b))
    return when(has_variance, corr / greatest(F.abs(corr), lit(1.0)))


def correlate_features(features: DataFrame) -> DataFrame:
    pairs = [
        {
            "feature_a": a,
            "feature_b": b,
            "records": count("*"),
            "correlation": _safe_corr(a, b),
        }
        for a, b in combinations(FEATURES, 2)
    ]
    return features.groupBy("is_ddos").agg(inline_rows(pairs))


def feature_correlations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute pairwise correlations of the six features per class to identify redundancy."""
    return correlate_features(get_scorable_features(read_records(spark, input_dir)))


def class_separation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure how well each feature separates the classes using the Kolmogorov-Smirnov distance."""
    features = get_scorable_features(read_records(spark, input_dir))
    return kolmogorov_smirnov(features, FEATURES).withColumnRenamed(
        "variable", "feature"
    )
