import os
from pathlib import Path

import pytest

from floodgauge.operators.hot_keys import HOT_ROWS_SETTING
from floodgauge.operators.joins import BROADCAST_BYTES_SETTING
from floodgauge.session import create_session
from tests.support.awkward import write_edge_case_tables
from tests.support.building import write_tables


@pytest.fixture(scope="session")
def spark():
    # Tests run thousands of tiny stages, so the JVM's C1 JIT compiler is sufficient.
    jvm_options = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": jvm_options,
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the time zone, so use one with a half-hour offset and DST.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = create_session("floodgauge tests", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained(spark):
    """A session with low thresholds, so a few hundred rows exercise the large-scale code paths."""
    session = spark.newSession()
    session.conf.set(HOT_ROWS_SETTING, "20")
    session.conf.set(BROADCAST_BYTES_SETTING, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(scope="session")
def recorded() -> str:
    """The folder of recorded traffic."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """A small input folder of edge cases: ties, boundary values, duplicates and invalid records."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """An input folder whose tables have no rows."""
    return write_tables(tmp_path_factory.mktemp("empty"))
