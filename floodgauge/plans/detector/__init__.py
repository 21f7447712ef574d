"""Detector jobs for scoring, evaluation, fitting, tuning and attack response."""

from floodgauge.plans.detector.fitting import (
    detector_cross_validation,
    detector_fit,
    detector_holdout_evaluation,
    fitted_record_scores,
)
from floodgauge.plans.detector.response import (
    blocklist_backtest,
    detection_delay,
    source_blocklist,
)
from floodgauge.plans.detector.scoring import (
    detector_evaluation,
    detector_quality,
    record_scores,
)
from floodgauge.plans.detector.tuning import (
    cutoff_sweep,
    detector_roc_auc,
    detector_weight_selection,
    score_calibration,
)

__all__ = [
    "blocklist_backtest",
    "cutoff_sweep",
    "detection_delay",
    "detector_cross_validation",
    "detector_evaluation",
    "detector_fit",
    "detector_holdout_evaluation",
    "detector_quality",
    "detector_roc_auc",
    "detector_weight_selection",
    "fitted_record_scores",
    "record_scores",
    "score_calibration",
    "source_blocklist",
]
