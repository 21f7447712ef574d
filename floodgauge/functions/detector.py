"""DDoS detector that scores traffic from 0 to 1 as the mean of eight weights.

Two weights indicate whether traffic targets the monitored port and a monitored host. The other six
measure how close a feature is to its mean in attack traffic: 1 at the mean, falling linearly to 0
at three standard deviations. Batch and streaming jobs share these expressions.
"""

import operator
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, least, lit, try_divide

from floodgauge.schema import FEATURES

WEIGHTS = ("w_port", "w_address", *(f"w_{feature}" for feature in FEATURES))


class Gaussian(NamedTuple):
    mean: float
    stddev: float


def mean_of(weights: Sequence[Column]) -> Column:
    return reduce(operator.add, weights) / len(weights)


def feature_weight(
    value: Column, mean: Column | float, stddev: Column | float
) -> Column:
    """Compute a feature's weight. A zero `stddev` gives 0, as `least` skips the null distance."""
    distance = try_divide(F.abs(value - mean), lit(3 * stddev))
    return 1 - least(distance, lit(1.0))


@dataclass(frozen=True)
class Detector:
    """Scores rows that have `destination_port`, `destination_address` and the six features.

    A row is flagged if its score is above `cutoff` or, with `inclusive`, equal to it.
    """

    port: int | None
    addresses: tuple[str, ...]
    profiles: Mapping[str, Gaussian]
    cutoff: float = 0.5
    inclusive: bool = False

    @classmethod
    def from_parameters(cls, parameters: Iterable[Row]) -> "Detector":
        """Build a detector from the output rows of the `detector_fit` job."""
        port, addresses, profiles = None, [], {}
        for row in parameters:
            if row.parameter_name in FEATURES:
                profiles[row.parameter_name] = Gaussian(row.mean, row.stddev)
            elif row.parameter_name == "port":
                port = int(row.chosen)
            else:
                addresses.append(row.chosen)
        return cls(port, tuple(sorted(addresses)), profiles)

    def profile(self, feature: str) -> Gaussian:
        """Return the feature's profile, defaulting to a zero-variance Gaussian."""
        return self.profiles.get(feature, Gaussian(0.0, 0.0))

    def target_weights(self) -> list[Column]:
        return [
            col("destination_port").eqNullSafe(self.port).cast("double"),
            col("destination_address").isin(list(self.addresses)).cast("double"),
        ]

    def weights(self) -> dict[str, Column]:
        feature_weights = [
            feature_weight(col(name), *self.profile(name)) for name in FEATURES
        ]
        return dict(zip(WEIGHTS, self.target_weights() + feature_weights, strict=True))

    def score(self) -> Column:
        return mean_of(list(self.weights().values()))

    def flags(self, score: Column) -> Column:
        return score >= self.cutoff if self.inclusive else score > self.cutoff

    def verdict(self, prefix: str = "") -> dict[str, Column]:
        """Return the `score` and `flagged` columns as a mapping for `withColumns`."""
        score = self.score()
        return {f"{prefix}score": score, f"{prefix}flagged": self.flags(score)}


def score_by_detector_index(
    detectors: Sequence[Detector], detector_index: Column
) -> Column:
    """Score each row with the detector at `detector_index`.

    Selecting parameters instead of full scores keeps the generated code small enough for the JIT.
    """

    def lookup(values: Iterable) -> Column:
        return array(*map(lit, values))[detector_index]

    target_weights = zip(
        *(detector.target_weights() for detector in detectors), strict=True
    )
    weights = [lookup(values) for values in target_weights]
    for feature in FEATURES:
        means, stddevs = zip(
            *(detector.profile(feature) for detector in detectors), strict=True
        )
        weights.append(feature_weight(col(feature), lookup(means), lookup(stddevs)))
    return mean_of(weights)


# Built-in parameters: the targeted port and hosts, and each feature's mean and standard
# deviation in attack traffic.
FIXED_DETECTOR = Detector(
    port=80,
    addresses=("192.168.100.3", "192.168.100.5", "192.168.100.6", "192.168.100.7"),
    profiles={
        "packets": Gaussian(5.909105626202674, 3.2784993361685184),
        "bytes": Gaussian(529.8851801659653, 240.0539442965255),
        "rate": Gaussian(0.27486262284753876, 0.18712897621757338),
        "byte_rate": Gaussian(33.86546680087338, 17.010164888097375),
        "flow_rate": Gaussian(0.27403419840566284, 0.15597820418003489),
        "flow_byte_rate": Gaussian(26.483191236399332, 14.608112880857705),
    },
)
