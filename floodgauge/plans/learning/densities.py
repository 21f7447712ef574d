"""Detectors that score traffic against fitted Gaussians. Each model has only a few parameters."""

import math
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, covar_pop, lit, sqrt

from floodgauge.functions.arithmetic import log_scale
from floodgauge.functions.detector import Gaussian
from floodgauge.plans.distributions.fits import fit_features
from floodgauge.plans.flows.rates import aggregate_flows, get_scorable_features
from floodgauge.schema import DDOS, FEATURES, FLOW_KEY, FLOW_VARIABLES, LEGIT, TOTALS
from floodgauge.sources.captures import materialize_captures, read_captures
from floodgauge.sources.collector import read_records

ANOMALY_FEATURES = (*TOTALS, *FLOW_VARIABLES)

# Regularisation term added to every variance. The log totals and log rates are almost collinear,
# so their covariance matrix is close to singular.
_RIDGE = 0.01


def _log_density(feature: str, fit: Gaussian) -> Column:
    """Return the feature's log density, omitting the constant term common to all Gaussians."""
    return -math.log(fit.stddev) - 0.5 * F.pow(
        (col(feature) - fit.mean) / fit.stddev, 2
    )


def bayes_log_odds(train_df: DataFrame) -> Column | None:
    """Return naive Bayes log odds of DDoS from the six features, or None if a class is missing."""
    class_counts = dict(train_df.groupBy("is_ddos").count().collect())
    if len(class_counts) < 2:
        return None
    valid_fits = fit_features(train_df).filter(col("stddev") > 0).collect()
    fits = {
        (row.traffic_type, row.variable): Gaussian(row.mean, row.stddev)
        for row in valid_fits
    }
    log_likelihood_ratios = [
        _log_density(feature, fits[DDOS, feature])
        - _log_density(feature, fits[LEGIT, feature])
        for feature in FEATURES
        if (DDOS, feature) in fits and (LEGIT, feature) in fits
    ]
    return sum(
        log_likelihood_ratios, lit(math.log(class_counts[True] / class_counts[False]))
    )


def anomaly_score(normal_flows: DataFrame) -> Column | None:
    """Return the Mahalanobis distance from `normal_flows` in log space, or None if it is empty."""
    log_features = [log_scale(col(name)) for name in ANOMALY_FEATURES]
    pairs = list(combinations_with_replacement(range(len(log_features)), 2))
    moments = (
        normal_flows.select(*log_features)
        .toDF(*ANOMALY_FEATURES)
        .agg(
            count("*"),
            array(*map(avg, ANOMALY_FEATURES)),
            array(
                *(covar_pop(ANOMALY_FEATURES[i], ANOMALY_FEATURES[j]) for i, j in pairs)
            ),
        )
    )
    flow_count, means, covariances = moments.first()
    if not flow_count:
        return None
    cov_matrix = np.zeros((len(log_features), len(log_features)))
    for (i, j), covariance in zip(pairs, covariances, strict=True):
        cov_matrix[i, j] = cov_matrix[j, i] = covariance
    whitening = np.linalg.inv(
        np.linalg.cholesky(cov_matrix + _RIDGE * np.eye(len(log_features)))
    )
    centred = [value - mean for value, mean in zip(log_features, means, strict=True)]
    whitened = [
        sum(factor * value for factor, value in zip(row, centred, strict=True))
        for row in whitening.tolist()
    ]
    return sqrt(sum(F.pow(component, 2) for component in whitened))


def _with_prediction(df: DataFrame, name: str, prediction: Column | None) -> DataFrame:
    """Add a model's prediction as a column. Return no rows if `prediction` is None."""
    return df.filter(lit(prediction is not None)).withColumn(
        name, lit(prediction).cast("double")
    )


def gaussian_bayes_detector(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score the collector's records with a Gaussian naive Bayes model trained on the captures."""
    log_odds = bayes_log_odds(materialize_captures(spark, input_dir))
    scored = _with_prediction(
        get_scorable_features(read_records(spark, input_dir)), "log_odds", log_odds
    )
    flagged = (col("log_odds") > 0).alias("flagged")
    return scored.select("record_id", "is_ddos", "log_odds", flagged)


def flow_anomaly_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score the captures' flows by their distance from the collector's legitimate flows."""
    score = anomaly_score(
        aggregate_flows(read_records(spark, input_dir)).filter(~col("is_ddos"))
    )
    flows = aggregate_flows(read_captures(spark, input_dir))
    scored = _with_prediction(flows, "anomaly_score", score)
    return scored.select(*FLOW_KEY, "is_ddos", "anomaly_score")
