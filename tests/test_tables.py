"""Tests for table overwrites, merges and recovery from partial writes. All lines are synthetic."""

import gzip
from pathlib import Path
from types import SimpleNamespace

import pytest

from floodgauge.plans.detector import blocklist_backtest, source_blocklist
from floodgauge.plans.flows import flow_rates, flow_totals_merge
from floodgauge.plans.ingest import capture_archive_publish
from floodgauge.sources.captures import read_captures
from floodgauge.sources.files import Location
from floodgauge.sources.versioned import VersionedTable, read_published
from floodgauge.sources.workspace import (
    SHARED_FOLDER_SETTING,
    get_shared_folder,
    stored,
)
from tests.support.building import line, make_record, write_tables
from tests.support.comparing import assert_same_rows


def test_intermediate_results_are_written_to_configured_shared_folder(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(SHARED_FOLDER_SETTING, str(tmp_path))
    files = stored(session.range(3)).inputFiles()
    assert files and all(str(tmp_path) in file for file in files)


def test_cluster_without_shared_folder_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def fail_before_marker_writes(patch):
    original_write_text = Location.write_text

    def write_or_fail(file, text):
        if file.parent.name == "_commits":
            raise InterruptedError
        original_write_text(file, text)

    patch.setattr(Location, "write_text", write_or_fail)


def test_table_deletes_only_stale_files_from_its_own_run(spark, tmp_path):
    (tmp_path / "values.txt").write_text("someone else's")
    VersionedTable(Location(spark, tmp_path)).replace(spark.range(0, 1), 0)
    table = VersionedTable(Location(spark, tmp_path))
    for version in (1, 2, 3):
        table.replace(spark.range(version, version + 1), version, keep_previous=True)
    assert table.versions() == [2, 3] and (tmp_path / "values.txt").exists()
    assert_same_rows(table.read(), [(3,)])
    assert_same_rows(table.read(before=3), [(2,)])
    assert_same_rows(spark.read.parquet(f"{tmp_path}/_replaced/*.parquet"), [(0,)])


def test_append_upserts_by_key_before_and_after_compaction(spark, tmp_path):
    table = VersionedTable(Location(spark, tmp_path), ["id"])
    for version in (9, 10, 11):
        updates_df = spark.range(version, version + 2).selectExpr(
            "id", f"{version} AS written_in"
        )
        table.append(updates_df, version)
        if version == 10:
            table.compact()
    assert table.versions() == [10, 11]
    assert_same_rows(
        read_published(spark, str(tmp_path)), [(9, 9), (10, 10), (11, 11), (12, 11)]
    )


def test_version_without_commit_marker_is_ignored(spark, tmp_path):
    table = VersionedTable(Location(spark, tmp_path / "odd [name]"))
    for version in (0, 1):
        table.append(spark.range(version, version + 1), version)
    uncommitted_attempt = table.write_attempt(spark.range(100), 2)
    # Simulate a partially copied Parquet file.
    Path(str(table.folder), f"{uncommitted_attempt}-99999.parquet").write_text("PAR1")
    assert_same_rows(read_published(spark, str(table.folder)), [(0,), (1,)])

    VersionedTable(table.folder).append(spark.range(2, 3), 2)
    for df in (table.read(), spark.read.parquet(table.folder.as_pattern())):
        assert_same_rows(df, [(0,), (1,), (2,)])


def test_new_blocklist_replaces_previous_version_for_all_readers(spark, tmp_path):
    output_dir = str(tmp_path / "blocklist")
    sources = ("203.0.113.1", "203.0.113.2")
    for source in sources:
        records = [make_record(source_address=source)] * 10 + [
            make_record(source_address="too few")
        ] * 9
        source_blocklist(
            spark, write_tables(tmp_path / source, records=records), output_dir
        )
        for blocklist_df in (
            read_published(spark, output_dir),
            spark.read.parquet(output_dir),
        ):
            assert_same_rows(blocklist_df.select("source_address"), [(source,)])

    captures = [
        line(source_address=address, attack=label)
        for address in sources
        for label in (1, 1, 0)
    ]
    backtest_df = blocklist_backtest(
        spark, write_tables(tmp_path / "later", captures), output_dir
    )
    assert_same_rows(backtest_df, [("192.168.100.3", 4, 2, 2, 1, 1)])


def test_overflowing_flow_total_is_null_without_affecting_other_totals(spark, tmp_path):
    max_long = 2**63 - 1
    input_rows = [("a.csv", 1, max_long), ("a.csv", 1, 1), ("b.csv", 1, 5)]
    input_rows += [
        ("a.csv", 2, max_long),
        ("b.csv", 2, 1),
        ("a.csv", 3, max_long - 1),
        ("b.csv", 3, 1),
    ]
    input_dir = write_tables(
        tmp_path / "input",
        captures=[
            (name, line(source_port=port, bytes=size))
            for name, port, size in input_rows
        ],
        records=[
            make_record(source_port=port, bytes=size) for _, port, size in input_rows
        ],
    )
    merged_df = flow_totals_merge(
        spark, input_dir, str(tmp_path / "totals"), compact=True
    )
    for flows_df in (flow_rates(spark, input_dir), merged_df):
        totals = flows_df.select(
            "source_port", "total_packets", "total_bytes", "flow_rate"
        ).collect()
        assert sorted(totals) == [
            (1, 18, None, 0.375),
            (2, 12, None, 0.375),
            (3, 12, max_long, 0.375),
        ]


def test_archive_in_input_folder_ingests_each_listed_file_once(
    spark, tmp_path, monkeypatch
):
    def publish(*file_names):
        paths = ",".join(str(tmp_path / name) for name in file_names)
        summary_df = capture_archive_publish(spark, paths, str(tmp_path / "archive"))
        return summary_df.select("file_name", "records", "total_packets")

    lines_by_file = {
        "a.csv": [line(packets=2**63 - 1), line()],
        "b.csv": [line()],
        "c.csv": [line()],
    }
    for name, lines in lines_by_file.items():
        (tmp_path / name).write_text("\n".join(lines))
    assert_same_rows(publish("b.csv"), [("b.csv", 1, 6)])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        fail_before_marker_writes(patch)
        publish("a.csv", "b.csv")
    assert read_published(spark, str(tmp_path / "archive")).count() == 1

    assert_same_rows(publish("b.csv", "a.csv"), [("a.csv", 2, None), ("b.csv", 1, 6)])
    archived_df = read_captures(spark, str(tmp_path / "archive")).select(
        "file_name", "line_id"
    )
    assert_same_rows(archived_df, [("a.csv", 1), ("a.csv", 2), ("b.csv", 1)])
    assert {file.name for file in tmp_path.iterdir()} == {"archive", *lines_by_file}


def test_merge_does_not_reread_processed_text_files(spark, tmp_path):
    input_dir = tmp_path / "captures"
    output_dir = str(tmp_path / "totals")
    input_dir.mkdir()
    (input_dir / "first.csv.gz").write_bytes(gzip.compress(line(packets=1).encode()))
    flow_totals_merge(spark, str(input_dir), output_dir)
    (input_dir / "first.csv.gz").write_text("no longer gzip, so reading it would fail")
    (input_dir / "second.csv").write_text(line(packets=2))
    flow = flow_totals_merge(spark, str(input_dir), output_dir).first()
    assert (flow.files, flow.total_packets) == (2, 3)
