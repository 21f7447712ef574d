"""Registry of jobs by name. A job takes a session and an input folder, and returns a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from floodgauge import streaming
from floodgauge.plans import (
    attacks,
    audits,
    detector,
    distributions,
    flows,
    ingest,
    learning,
    study,
    traffic,
)

JOB_MODULES = (
    ingest,
    traffic,
    flows,
    distributions,
    detector,
    study,
    attacks,
    audits,
    learning,
    streaming,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(module, name) for module in JOB_MODULES for name in module.__all__
}
