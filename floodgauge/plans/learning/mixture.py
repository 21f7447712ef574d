"""A three-component Gaussian mixture model of the log byte rates of legitimate flows.

One pass aggregates all values into a histogram with each bin's count, mean and variance. The bin
width is a fifth of the minimum component standard deviation, so expectation-maximisation (EM) is
as accurate on the histogram as on the raw values, and its iterations and restarts need no further
passes. The logarithm of a double spans under 150,000 bins, regardless of the number of flows.
"""

from itertools import combinations
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, floor, log, var_pop

from floodgauge.functions.arithmetic import clamp_to_finite
from floodgauge.plans.flows.rates import aggregate_flows
from floodgauge.sources.collector import read_records
from floodgauge.sources.workspace import create_local_dataframe

NUM_COMPONENTS = 3
MIN_STDDEV = 0.05

_BIN_WIDTH = MIN_STDDEV / 5
_INIT_QUANTILES = (0.005, 0.1, 0.3, 0.5, 0.7, 0.9, 0.995)
_TRIAL_ITERATIONS = 25
_NUM_TOP_CANDIDATES = 3
_FINAL_ITERATIONS = 300


class Histogram(NamedTuple):
    shares: np.ndarray
    means: np.ndarray
    variances: np.ndarray


class Mixture(NamedTuple):
    weights: np.ndarray
    means: np.ndarray
    stddevs: np.ndarray


def _log_densities(bins: Histogram, mixture: Mixture) -> np.ndarray:
    """Return the mean log of the weighted density per component and bin, up to a constant."""
    weights, means, stddevs = (values[:, None] for values in mixture)
    squared_deviations = (bins.means - means) ** 2 + bins.variances
    return np.log(weights / stddevs) - squared_deviations / (2 * stddevs**2)


def _log_likelihood(bins: Histogram, mixture: Mixture) -> float:
    return float(np.logaddexp.reduce(_log_densities(bins, mixture)) @ bins.shares)


def _run_em(bins: Histogram, mixture: Mixture, iterations: int) -> Mixture:
    for _ in range(iterations):
        log_densities = _log_densities(bins, mixture)
        # The epsilon prevents division by zero when a component has zero density in every bin.
        densities = np.exp(log_densities - log_densities.max(axis=0)) + 1e-200
        responsibilities = densities / densities.sum(axis=0) * bins.shares
        weights = responsibilities.sum(axis=1)
        means = responsibilities @ bins.means / weights
        sum_squares = (
            responsibilities * ((bins.means - means[:, None]) ** 2 + bins.variances)
        ).sum(axis=1)
        mixture = Mixture(
            weights, means, np.maximum(np.sqrt(sum_squares / weights), MIN_STDDEV)
        )
    return mixture


def _build_initial_mixtures(bins: Histogram) -> list[Mixture]:
    """Build all combinations of wide components at quantiles and narrow ones at the densest bins."""
    stddev = np.sqrt(bins.shares @ (bins.means - bins.shares @ bins.means) ** 2)
    quantiles = bins.means[np.searchsorted(np.cumsum(bins.shares), _INIT_QUANTILES)]
    candidates = [
        (mean, max(stddev / NUM_COMPONENTS, MIN_STDDEV)) for mean in quantiles
    ]
    candidates += [
        (mean, MIN_STDDEV) for mean in bins.means[np.argsort(-bins.shares)[:2]]
    ]
    weights = np.full(NUM_COMPONENTS, 1 / NUM_COMPONENTS)
    component_sets = combinations(candidates, NUM_COMPONENTS)
    return [Mixture(weights, *np.array(components).T) for components in component_sets]


def _fit_best_mixture(bins: Histogram) -> Mixture:
    trials = [
        _run_em(bins, initial, _TRIAL_ITERATIONS)
        for initial in _build_initial_mixtures(bins)
    ]
    top_candidates = sorted(trials, key=lambda trial: -_log_likelihood(bins, trial))[
        :_NUM_TOP_CANDIDATES
    ]
    refined = [
        _run_em(bins, candidate, _FINAL_ITERATIONS) for candidate in top_candidates
    ]
    return max(refined, key=lambda mixture: _log_likelihood(bins, mixture))


def fit_rate_mixture(flows: DataFrame) -> DataFrame:
    """Fit three components, ordered by mean. Return no rows with under three distinct rates."""
    rate = col("flow_byte_rate")
    log_rates = flows.filter(rate > 0).select(log(clamp_to_finite(rate)).alias("value"))
    histogram = log_rates.groupBy(floor(col("value") / _BIN_WIDTH))
    bins = sorted(histogram.agg(count("*"), avg("value"), var_pop("value")).collect())
    rows = []
    if len(bins) >= NUM_COMPONENTS or log_rates.distinct().count() >= NUM_COMPONENTS:
        _, counts, means, variances = map(np.array, zip(*bins, strict=True))
        mixture = _fit_best_mixture(Histogram(counts / counts.sum(), means, variances))
        components = np.array(mixture).T[np.argsort(mixture.means)].tolist()
        rows = [
            (index, int(counts.sum()), *params)
            for index, params in enumerate(components, 1)
        ]
    schema = "component int, flows bigint, weight double, mean double, stddev double"
    return create_local_dataframe(flows.sparkSession, rows, schema)


def legit_rate_mixture(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit a three-Gaussian mixture to legitimate flows' log byte rates, as one fits poorly."""
    flows = aggregate_flows(read_records(spark, input_dir))
    return fit_rate_mixture(flows.filter(~col("is_ddos")))
