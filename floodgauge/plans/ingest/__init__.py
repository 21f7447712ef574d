"""Load, validate and sample the raw inputs."""

from floodgauge.plans.ingest.archive import capture_archive_publish
from floodgauge.plans.ingest.loading import (
    capture_ingest,
    capture_reject_counts,
    port_catalog_load,
    port_catalog_strict_check,
)
from floodgauge.plans.ingest.sampling import capture_sample, sampled_study_estimates

__all__ = [
    "capture_archive_publish",
    "capture_ingest",
    "capture_reject_counts",
    "capture_sample",
    "port_catalog_load",
    "port_catalog_strict_check",
    "sampled_study_estimates",
]
