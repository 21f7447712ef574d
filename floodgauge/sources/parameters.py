"""Load detector parameters saved by the `detector_fit` job."""

from pyspark.sql import SparkSession

from floodgauge.functions.detector import FIXED_DETECTOR, Detector
from floodgauge.sources.versioned import read_published


def load_detector(spark: SparkSession, parameters_dir: str | None) -> Detector:
    """Load the detector from `parameters_dir`, or return `FIXED_DETECTOR` if it is None."""
    if parameters_dir is None:
        return FIXED_DETECTOR
    return Detector.from_parameters(read_published(spark, parameters_dir).collect())
