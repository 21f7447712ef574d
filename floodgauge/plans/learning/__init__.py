"""Machine learning alternatives to the hand-built detector, and statistical traffic models."""

from floodgauge.plans.learning.classifiers import (
    attack_kind_classifier,
    learned_detector_weights,
    learned_record_classifier,
)
from floodgauge.plans.learning.clusters import flow_clusters
from floodgauge.plans.learning.densities import (
    flow_anomaly_scores,
    gaussian_bayes_detector,
)
from floodgauge.plans.learning.mixture import legit_rate_mixture

__all__ = [
    "attack_kind_classifier",
    "flow_anomaly_scores",
    "flow_clusters",
    "gaussian_bayes_detector",
    "learned_detector_weights",
    "learned_record_classifier",
    "legit_rate_mixture",
]
