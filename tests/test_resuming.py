"""Tests for streaming jobs that resume with new input after a restart. All lines are synthetic."""

import pyarrow.parquet as pq
import pytest

from floodgauge import streaming
from floodgauge.sources.files import Location
from floodgauge.sources.wire import decode_live_records
from floodgauge.streaming.feeds import RELAY_LOG, StoredLog
from floodgauge.streaming.scores import aggregate_flow_state
from tests.support.building import timestamp_at, line, write_table, write_tables
from tests.support.comparing import assert_matches_sql, assert_same_rows
from tests.support.plans import get_executed_plan
from tests.support.running import get_selected_param_values, run_concurrently

BENIGN_FLOW = {"packets": 9000, "bytes": 10**7, "rate": 500, "attack": 0}

# Port 1's session and port 2's one-second window span the restart. Port 3's flow ends before it.
ROWS_BEFORE_RESTART = [
    (1, timestamp_at(0), line(source_port=3)),
    (2, timestamp_at(70), line(source_port=1)),
    (3, timestamp_at(100.2), line(source_port=2)),
]
ROWS_AFTER_RESTART = [
    (4, timestamp_at(100.7), line(source_port=2, **BENIGN_FLOW)),
    (5, timestamp_at(130), line(source_port=1)),
    (6, timestamp_at(131), line(source_port=4)),
    (6, timestamp_at(131), line(source_port=4)),
]
# Hand-calculated expected values for a subset of each job's output columns.
EXPECTED_AFTER_RESTART = {
    "live_score_history": (
        "source_port second_start records total_packets flagged",
        [
            (3, timestamp_at(0), 1, 6, True),
            (1, timestamp_at(70), 1, 6, True),
            (2, timestamp_at(100), 2, 9006, False),
            (1, timestamp_at(130), 1, 12, True),
            (4, timestamp_at(131), 2, 12, True),
        ],
    ),
    "live_first_alerts": (
        "source_port alert_second",
        [(3, timestamp_at(0)), (1, timestamp_at(70)), (4, timestamp_at(131))],
    ),
    "live_flow_sessions": (
        "source_port session_start last_received_at records",
        [
            (3, timestamp_at(0), timestamp_at(0), 1),
            (1, timestamp_at(70), timestamp_at(130), 2),
            (2, timestamp_at(100.2), timestamp_at(100.7), 2),
        ]
        + [(4, timestamp_at(131), timestamp_at(131), 2)],
    ),
    "live_restart_recovery": (
        "source_port records total_bytes",
        [(1, 2, 1080), (2, 2, 10_000_540), (3, 1, 540), (4, 2, 1080)],
    ),
    "replayed_capture_evaluation": (
        "is_ddos live_flagged batch_verdict records",
        [(True, True, "flagged", 5), (False, False, "unflagged", 1)],
    ),
    "live_second_sum_scores": (
        "source_port last_second second_packets",
        [
            (1, timestamp_at(130), 6),
            (2, timestamp_at(100), 9006),
            (3, timestamp_at(0), 6),
            (4, timestamp_at(131), 12),
        ],
    ),
    "live_replay_safe_totals": ("records total_packets replayed_rows", [(6, 9030, 1)]),
    "live_flow_scores": (
        "source_port total_packets last_packets",
        [(1, 12, 0), (2, 9006, 0), (3, 6, 0), (4, 12, 6)],
    ),
}
JOBS_WITH_TOTALS = (
    "live_flow_scores",
    "live_flow_sessions",
    "live_replay_safe_totals",
    "live_score_history",
    "live_service_counts",
)


@pytest.fixture(scope="module")
def resumed(request, spark, tmp_path_factory):
    job_dirs = {
        job: tmp_path_factory.mktemp(job)
        for job in get_selected_param_values(request, "job")
    }

    def run_with_restart(job):
        for batch_id, rows in enumerate([ROWS_BEFORE_RESTART, ROWS_AFTER_RESTART]):
            capture_rows = {(line_id, "flood.csv", text) for line_id, _, text in rows}
            write_table(job_dirs[job], "live_lines", rows[::-1], prefix=f"{batch_id}-")
            write_table(
                job_dirs[job],
                "capture_lines",
                list(capture_rows),
                prefix=f"{batch_id}-",
            )
            result_df = getattr(streaming, job)(
                spark, str(job_dirs[job]), str(job_dirs[job] / "state")
            )
        assert_matches_sql(result_df, str(job_dirs[job]), job)
        return result_df.select(EXPECTED_AFTER_RESTART[job][0].split()).collect()

    return run_concurrently(run_with_restart, job_dirs)


@pytest.fixture(scope="module")
def overflowed(request, spark, tmp_path_factory):
    live_rows = [
        (1, timestamp_at(0), line(bytes=2**63 - 1)),
        (2, timestamp_at(0), line()),
    ]
    input_dir = write_tables(tmp_path_factory.mktemp("overflow"), live=live_rows)
    jobs = get_selected_param_values(request, "job")
    return run_concurrently(
        lambda job: getattr(streaming, job)(spark, input_dir).first(), jobs
    )


@pytest.mark.parametrize("job", JOBS_WITH_TOTALS)
def test_only_overflowing_total_is_null(overflowed, job):
    row = overflowed[job].result()
    assert (row.total_packets, row.total_bytes) == (12, None)
    assert row.asDict().get("flagged", True)


@pytest.fixture(scope="module")
def without_files(request, spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("no files")
    for table in (RELAY_LOG, "capture_lines.parquet"):
        (input_dir / table).mkdir()
    jobs = get_selected_param_values(request, "job")
    return run_concurrently(
        lambda job: getattr(streaming, job)(spark, str(input_dir)).collect(), jobs
    )


@pytest.mark.parametrize(
    "job", [*EXPECTED_AFTER_RESTART, "live_feed_health", "live_source_blocklist"]
)
def test_empty_log_directory_returns_no_rows(without_files, job):
    assert without_files[job].result() == []


@pytest.mark.parametrize(
    "job", [streaming.live_flow_scores, streaming.live_second_sum_scores]
)
def test_single_line_batch_updates_and_writes_one_flow(spark, tmp_path, job):
    class SingleAppendLog(StoredLog):
        def drive(self, query):
            query.processAllAvailable()
            existing_files.update(tmp_path.glob("scores/*.parquet"))
            last_batch_id = query.lastProgress.batchId
            write_table(
                tmp_path,
                "live_lines",
                [(999, timestamp_at(9), line(source_port=7))],
                prefix="next",
            )
            query.processAllAvailable()
            query.stop()
            state_metrics = [
                progress.stateOperators[0]
                for progress in query.recentProgress
                if progress.batchId > last_batch_id
            ]
            assert (
                state_metrics[-1].numRowsUpdated,
                state_metrics[-1].numRowsTotal,
            ) == (1, 200)

    existing_files = set()
    write_table(
        tmp_path,
        "live_lines",
        [(n, timestamp_at(0), line(source_port=n)) for n in range(200)],
    )
    scores_df = job(
        spark, SingleAppendLog(Location(spark, tmp_path) / RELAY_LOG), str(tmp_path)
    )
    new_files = set(tmp_path.glob("scores/*.parquet")) - existing_files
    assert sum(pq.read_metadata(file).num_rows for file in new_files) == 1
    assert scores_df.filter("score IS NOT NULL").count() == 200


def test_flow_state_is_aggregated_without_sorting(spark, awkward):
    records_df = decode_live_records(spark.read.parquet(f"{awkward}/{RELAY_LOG}"))
    assert "Sort" not in get_executed_plan(aggregate_flow_state(records_df))


def test_late_line_older_than_closed_windows_is_still_counted(spark, tmp_path):
    for rows in (
        [(1, timestamp_at(5), line()), (2, timestamp_at(9), line(source_port=2))],
        [(3, timestamp_at(1), line())],
    ):
        write_table(tmp_path, "live_lines", rows, prefix=f"{len(rows)}-")
        history_df = streaming.live_score_history(spark, str(tmp_path), str(tmp_path))
    expected = [
        (1024, timestamp_at(5), 6),
        (1024, timestamp_at(6), 12),
        (2, timestamp_at(9), 6),
    ]
    assert_same_rows(
        history_df.select("source_port", "second_start", "total_packets"), expected
    )


def test_blocks_merge_expire_and_recur_and_only_active_ones_are_published(
    spark, tmp_path
):
    def make_burst(source, second, ports, **overrides):
        lines = [
            line(source_address=source, source_port=port, **overrides) for port in ports
        ]
        return [(hash((text, second)), timestamp_at(second), text) for text in lines]

    flood_ports = range(10)
    benign_ports = range(10, 20)
    batches = [
        (
            make_burst("a", 0, flood_ports)
            + make_burst("b", 0, flood_ports)
            + make_burst("nine", 0, range(9)),
            {"a", "b"},
        ),
        (
            make_burst("a", 300, flood_ports) + make_burst("half", 300, flood_ports),
            {"a", "half"},
        ),
        (
            make_burst("half", 300.5, benign_ports, **BENIGN_FLOW)
            + make_burst("b", 301, flood_ports),
            {"a", "b"},
        ),
        (make_burst("other", 600.9, [1]), {"b"}),
    ]
    for batch_id, (rows, expected_active) in enumerate(batches):
        write_table(tmp_path, "live_lines", rows, prefix=f"{batch_id}-")
        folder = str(tmp_path)
        entries_df = streaming.live_source_blocklist(
            spark, folder, folder, f"{folder}/list"
        )
        assert (
            set(pq.read_table(tmp_path / "list")["source_address"].to_pylist())
            == expected_active
        )
    expected = [
        ("a", timestamp_at(0), timestamp_at(600), False),
        ("b", timestamp_at(0), timestamp_at(300), False),
        ("b", timestamp_at(301), timestamp_at(601), True),
    ]
    assert_same_rows(entries_df, expected)
