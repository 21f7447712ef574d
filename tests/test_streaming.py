"""The live jobs over many batches and across crashes. All lines are made up."""

import math
import os
import threading
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from floodgauge import streaming
from floodgauge.plans.detector.fitting import fit_and_save
from floodgauge.sources import versioned
from floodgauge.sources.files import Location
from floodgauge.streaming.feeds import RELAY_LOG, Backlog, StoredLog, TextFeed
from floodgauge.streaming.rehearsal import FirstBatchOnly
from floodgauge.streaming.runtime import open_feed
from tests.support.building import timestamp_at, line, write_table, write_tables
from tests.support.comparing import (
    assert_matches_sql,
    assert_same_rows,
    run_sql_as_dicts,
)
from tests.support.running import get_selected_param_values, run_concurrently

ORDER_INDEPENDENT_JOBS = (
    "live_feature_drift",
    "live_feed_health",
    "live_fitted_scores",
    "live_flow_scores",
    "live_records_decode",
    "live_replay_safe_totals",
    "live_second_sum_scores",
    "live_service_counts",
    "live_target_windows",
)
ORDER_DEPENDENT_JOBS = (
    "live_first_alerts",
    "live_flow_sessions",
    "live_score_history",
    "live_source_blocklist",
)
CRASH_MESSAGE = "crash staged by the test"


def crash_once_per_job(patch: pytest.MonkeyPatch) -> None:
    """Make a job fail right after one of its tables has taken the rows of a later batch.

    That is the worst moment: the batch is partly written but not yet in the checkpoint.
    """
    append = versioned.VersionedTable.append
    crashed = set()
    lock = threading.Lock()

    def append_then_crash(table, rows, version, notes=None):
        append(table, rows, version, notes)
        job_folder = str(table.folder.parent)
        with lock:
            if version and not notes and job_folder not in crashed:
                crashed.add(job_folder)
                raise RuntimeError(CRASH_MESSAGE)

    patch.setattr(versioned.VersionedTable, "append", append_then_crash)


def split_into_batches(
    input_dir: str, table: str, order: list[str], count: int
) -> list[list[dict]]:
    rows = pq.read_table(f"{input_dir}/{table}.parquet").to_pylist()
    rows.sort(key=lambda row: [row[name] for name in order])
    size = math.ceil(len(rows) / count)
    return [rows[start : start + size] for start in range(0, len(rows), size)]


@pytest.fixture(scope="module")
def recovered(request, spark, strained, awkward, tmp_path_factory):
    root = tmp_path_factory.mktemp("checkpoints")
    for number, rows in enumerate(
        split_into_batches(awkward, "live_lines", ["received_at", "line_id"], 4)
    ):
        write_table(root, "live_lines", rows, prefix=f"{number}-")
        os.utime(root / RELAY_LOG / f"{number}-0.parquet", (number + 1, number + 1))
    other_inputs = {
        "live_feature_drift": {"captures_dir": awkward},
        "live_fitted_scores": {"parameters_dir": fit_and_save(spark, awkward)},
        "live_service_counts": {"catalog_dir": awkward},
    }
    deliveries = split_into_batches(awkward, "capture_lines", ["line_id"], 4)

    def run(job):
        if job == "replayed_capture_evaluation":
            while deliveries:
                write_table(
                    root,
                    "capture_lines",
                    deliveries.pop(0),
                    prefix=f"{len(deliveries)}-",
                )
                result = streaming.replayed_capture_evaluation(
                    strained, str(root), str(root / job)
                )
            return result
        source = StoredLog(Location(spark, awkward) / RELAY_LOG, files_per_batch=1)
        if job in ORDER_DEPENDENT_JOBS:
            source = Backlog(Location(spark, root) / RELAY_LOG, files_per_batch=1)
        return getattr(streaming, job)(
            spark, source, str(root / job), **other_inputs.get(job, {})
        )

    def crash_and_resume(job):
        with pytest.raises(StreamingQueryException, match=CRASH_MESSAGE):
            run(job)
        assert_matches_sql(run(job), awkward, job)
        return root / job

    with pytest.MonkeyPatch.context() as patch:
        crash_once_per_job(patch)
        return run_concurrently(
            crash_and_resume, dict.fromkeys(get_selected_param_values(request, "job"))
        )


@pytest.mark.parametrize("job", ["live_feed_health"])
def test_quarantine_holds_each_rejected_row_once_and_unchanged(
    spark, awkward, recovered, job
):
    inspected = run_sql_as_dicts(awkward, "live_fields")
    rejected = {row["line_id"] for row in inspected if not row["is_decoded"]}
    rows = spark.read.parquet(f"{awkward}/{RELAY_LOG}").collect()
    quarantine = spark.read.parquet(str(recovered[job].result() / "quarantine"))
    assert_same_rows(quarantine, [row for row in rows if row.line_id in rejected])


@pytest.mark.parametrize("job", ["live_flow_sessions"])
def test_closed_sessions_leave_no_state(spark, awkward, recovered, job):
    folder = recovered[job].result()
    sessions = run_sql_as_dicts(awkward, job)
    end = max(row["received_at"] for row in run_sql_as_dicts(awkward, "live_fields"))
    still_open = sum(
        (end - row["last_received_at"]).total_seconds() < 61 for row in sessions
    )
    assert (
        spark.read.format("statestore").load(str(folder / "checkpoint")).count()
        == still_open
    )
    assert (
        spark.read.parquet(str(folder / "sessions")).count()
        == len(sessions) - still_open
        > 0
    )


def test_a_second_or_a_pause_that_spans_batches_counts_whole(spark, tmp_path):
    harmless = line(packets=9000, bytes=10**7, rate=500)
    batches = [
        [(1, timestamp_at(0.5), line())],
        [
            (2, timestamp_at(0.5), harmless),
            (3, timestamp_at(60.5), line(source_port=2)),
        ],
        [
            (4, timestamp_at(60.5), harmless),
            (5, timestamp_at(120.500001), harmless),
            (6, timestamp_at(9999), ""),
        ],
    ]

    def run(job):
        for number, rows in enumerate(batches):
            write_table(
                tmp_path / job.__name__, "live_lines", rows, prefix=f"batch{number}-"
            )
            feed = Backlog(Location(spark, tmp_path / job.__name__ / RELAY_LOG))
            result = job(spark, feed, str(tmp_path / job.__name__ / "state"))
        return result

    results = run_concurrently(
        run, [streaming.live_first_alerts, streaming.live_flow_sessions]
    )
    alerts, sessions = (future.result() for future in results.values())
    assert_same_rows(
        alerts.select("source_port", "alert_second"), [(2, timestamp_at(60))]
    )
    assert_same_rows(
        sessions.select("source_port", "session_start", "records"),
        [
            (1024, timestamp_at(0.5), 3),
            (1024, timestamp_at(120.500001), 1),
            (2, timestamp_at(60.5), 1),
        ],
    )


def test_restart_reads_every_row_exactly_once(spark, awkward, tmp_path, monkeypatch):
    def counting(drive):
        def drive_and_count(feed, query):
            drive(feed, query)
            query.stop()
            rows_read.append(
                sum(progress.numInputRows for progress in query.recentProgress)
            )

        return drive_and_count

    for feed in (StoredLog, FirstBatchOnly):
        monkeypatch.setattr(feed, "drive", counting(feed.drive))
    one_file = write_tables(
        tmp_path, live=[(number, timestamp_at(0), line()) for number in range(3)]
    )
    for input_dir in (awkward, one_file):
        rows_read = []
        streaming.live_restart_recovery(spark, input_dir)
        assert len(rows_read) == 2 and all(rows_read)
        assert sum(rows_read) == len(run_sql_as_dicts(input_dir, "live_fields"))


def until_quiet(feed, *queries):
    for query in queries:
        query.processAllAvailable()


def test_followed_lines_count_in_the_order_received_and_ten_flows_are_printed(
    spark, tmp_path, monkeypatch, capsys
):
    deliveries = [
        {
            "first": [line(source_port=1024 + number) for number in range(12)]
            + ["junk", ""]
        },
        {
            "z older": [line(sensor_seq=9, packets=1)],
            "a newer": [
                line(sensor_seq=2, packets=7),
                line(sensor_seq=None, packets=9),
            ],
        },
    ]
    monkeypatch.setattr(TextFeed, "wait_for", until_quiet)
    incoming = tmp_path / "incoming"
    incoming.mkdir()
    for files in deliveries:
        for age, (name, lines) in enumerate(files.items(), 1):
            Path(incoming, name).write_text("\n".join(lines))
            os.utime(incoming / name, (age, age))
        feed = TextFeed.from_folder(
            str(incoming), Location(spark, tmp_path / "spool"), False
        )
        scores = streaming.live_flow_scores(spark, feed, str(tmp_path / "state"))
    packets = Counter((row.total_packets, row.last_packets) for row in scores.collect())
    assert packets == {(6, 0): 11, (23, 9): 1}
    assert capsys.readouterr().out.count("|203.0.113.1") == 20


def test_a_silent_feed_still_lets_flows_fall_idle_and_alerts_out(
    spark, tmp_path, monkeypatch
):
    def until_some_batches_of_silence(feed, spooling, query):
        while not any(batch.batchId >= 4 for batch in query.recentProgress):
            assert not spooling.awaitTermination(1) and not query.awaitTermination(1)

    def follow(job):
        return job(
            spark, f"follow:{tmp_path / 'incoming'}", str(tmp_path / job.__name__)
        )

    (tmp_path / "incoming").mkdir()
    (tmp_path / "incoming" / "only.txt").write_text(line())
    monkeypatch.setattr(TextFeed, "wait_for", until_some_batches_of_silence)
    jobs = [
        streaming.live_flow_scores,
        streaming.live_first_alerts,
        streaming.live_feed_health,
    ]
    scores, _, health = (
        future.result() for future in run_concurrently(follow, jobs).values()
    )
    alerts = spark.read.parquet(str(tmp_path / "live_first_alerts" / "alerts"))
    assert_same_rows(scores.select("total_packets", "last_packets"), [(6, 0)])
    assert_same_rows(alerts.select("source_port", "seconds_to_alert"), [(1024, 0)])
    assert_same_rows(health.select("received", "rejected"), [(1, 0)])

    tables = {"scores": 2, "alerts": 1, "minute_parts": 1, "quarantine": 0}
    for table, most_versions in tables.items():
        assert len(list(tmp_path.glob(f"*/{table}/_commits/v*"))) <= most_versions
    assert not list(tmp_path.glob("*/quarantine/v*"))
    assert not list(tmp_path.glob("*/spool/**/batch-0"))


def test_socket_source_is_spooled_as_relay_rows_every_second(spark, tmp_path):
    # Declaring the stream connects to nothing.
    feed = open_feed(
        spark, "socket://sensor.invalid:9999", Location(spark, tmp_path), True
    )
    columns = [
        ("line_id", "bigint"),
        ("received_at", "timestamp_ntz"),
        ("line", "string"),
    ]
    assert feed.text.isStreaming and feed.text.columns == ["line", "origin"]
    assert feed.lines().isStreaming and feed.lines().dtypes == columns
    assert feed.trigger == {"processingTime": "1 second"}


def test_state_survives_a_source_that_starts_afresh(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(TextFeed, "wait_for", until_quiet)
    for connection, packets in enumerate([(1, 2), (30, 50, 40)]):
        sent = tmp_path / f"connection{connection}"
        sent.mkdir()
        (sent / "lines.txt").write_text(
            "\n".join(line(packets=count) for count in packets)
        )
        text = spark.readStream.text(str(sent)).selectExpr(
            "value AS line", "0 AS origin"
        )
        feed = TextFeed(
            text, Location(spark, tmp_path / "spool"), resumable=False, ticking=False
        )
        flow = streaming.live_flow_scores(spark, feed, str(tmp_path / "state")).first()
    assert (flow.total_packets, flow.last_packets) == (123, 40)


def test_unsuitable_sources_are_refused(spark, tmp_path):
    folder = write_tables(tmp_path)
    with pytest.raises(ValueError, match="host:port"):
        streaming.live_socket_monitor(spark, "socket://sensor.invalid")
    with pytest.raises(ValueError, match="arrival order"):
        streaming.live_score_history(
            spark, StoredLog(Location(spark, folder) / RELAY_LOG)
        )
    with pytest.raises(ValueError, match="line ids"):
        streaming.live_replay_safe_totals(spark, f"follow:{folder}")
    with pytest.raises(ValueError, match="port catalogue"):
        streaming.live_service_counts(spark, f"follow:{folder}")
