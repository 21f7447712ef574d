"""Test input scan counts of the jobs that fit and evaluate the detector. All traffic is synthetic."""

import pytest

from floodgauge.plans import detector
from floodgauge.plans.detector import fitting
from tests.support.building import line, make_record, write_tables
from tests.support.comparing import assert_same_rows
from tests.support.passes import rows_moved
from tests.support.plans import forbid_plan_pattern
from tests.test_brute_force import check_cross_validation

RECORD_COUNT = 600
parametrize_jobs = pytest.mark.parametrize(
    "job", [detector.detector_holdout_evaluation, detector.detector_cross_validation]
)


def varied(number: int) -> dict:
    """Return overrides that put every third record in one hot flow and the rest in small flows."""
    return {
        "source_port": number % 101 if number % 3 else 4444,
        "destination_port": 443 if number % 3 and number % 101 < 30 else 80,
        "packets": 3 + number % 7,
        "bytes": 400 + number,
        "duration": float(number % 23),
        "rate": 0.2 + number / 1000,
        "attack": int(number % 4 > 0),
    }


@pytest.fixture(scope="module")
def flooded(tmp_path_factory) -> str:
    records = [make_record(**varied(index)) for index in range(RECORD_COUNT)]
    return write_tables(tmp_path_factory.mktemp("flooded"), [line()], records, files=2)


@pytest.fixture(scope="module")
def faulty(tmp_path_factory) -> str:
    """Write 68 records, each twice with the same ID: six invalid, three in flows without rates."""
    required = (
        "source_address",
        "source_port",
        "destination_address",
        "protocol",
        "bytes",
        "end_time",
    )
    overrides = [
        *map(varied, range(60)),
        {"attack": None},
        {"source_port": 7777, "duration": 0.0},
    ]
    overrides += [{column: None} for column in required]
    records = [
        make_record(record_id=index, **fields) for index, fields in enumerate(overrides)
    ]
    captures = [*(line(**fields) for fields in overrides), None, ""]
    return write_tables(tmp_path_factory.mktemp("faulty"), captures * 2, records * 2)


def get_persisted_rdd_ids(spark) -> set[int]:
    return set(spark.sparkContext._jsc.getPersistentRDDs())


@parametrize_jobs
def test_table_is_scanned_once_and_not_cached_in_memory(
    strained, flooded, job, monkeypatch
):
    forbid_plan_pattern(monkeypatch, strained, forbidden=r"StorageLevel\([^)]*memory")
    initial_rdd_ids = get_persisted_rdd_ids(strained)
    with rows_moved(strained) as row_counts:
        job(strained, flooded).collect()
    assert RECORD_COUNT <= row_counts["read"] < 2 * RECORD_COUNT
    assert get_persisted_rdd_ids(strained) <= initial_rdd_ids


@parametrize_jobs
def test_failed_job_does_not_leak_persisted_rdds(spark, flooded, job, monkeypatch):
    def materialize_and_fail(records_df, *_):
        records_df.select(*fitting.SCORING_COLUMNS).count()
        raise RuntimeError("failure staged by the test")

    monkeypatch.setattr(fitting, "fit_parameters", materialize_and_fail)
    initial_rdd_ids = get_persisted_rdd_ids(spark)
    with pytest.raises(RuntimeError, match="staged"):
        job(spark, flooded)
    assert get_persisted_rdd_ids(spark) <= initial_rdd_ids


def test_cross_validation_counts_duplicates_and_skips_rows_without_features(
    strained, faulty
):
    matrices = detector.detector_cross_validation(strained, faulty).collect()
    check_cross_validation(matrices, faulty)
    assert sum(sum(matrix[1:]) for matrix in matrices) == 2 * 59


def test_empty_table_returns_zero_counts_for_every_fold(spark, empty):
    matrices_df = detector.detector_cross_validation(spark, empty)
    assert_same_rows(matrices_df, [(fold, 0, 0, 0, 0) for fold in range(5)])
