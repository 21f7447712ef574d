"""Per-class distributions of record and flow features."""

from floodgauge.plans.distributions.comparison import (
    class_separation,
    feature_correlations,
)
from floodgauge.plans.distributions.curves import gaussian_curves, gaussian_fit_check
from floodgauge.plans.distributions.fits import (
    flow_rate_distributions,
    record_distributions,
)
from floodgauge.plans.distributions.outliers import (
    iterated_outlier_trim,
    record_outlier_cleaning,
)
from floodgauge.plans.distributions.ranks import (
    approx_record_quartiles,
    record_value_ranks,
)

__all__ = [
    "approx_record_quartiles",
    "class_separation",
    "feature_correlations",
    "flow_rate_distributions",
    "gaussian_curves",
    "gaussian_fit_check",
    "iterated_outlier_trim",
    "record_distributions",
    "record_outlier_cleaning",
    "record_value_ranks",
]
