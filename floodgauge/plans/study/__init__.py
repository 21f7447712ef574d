"""The study: the eight core analyses of a capture, run together."""

from floodgauge.plans.study.analyses import full_study_run
from floodgauge.plans.study.dashboard import dashboard_export, dashboard_import
from floodgauge.plans.study.variants import study_variant_timings

__all__ = [
    "dashboard_export",
    "dashboard_import",
    "full_study_run",
    "study_variant_timings",
]
