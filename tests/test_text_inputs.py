"""Tests for jobs that read text files, samples and ingested records. All lines are synthetic."""

import gzip
import math
from collections import Counter
from pathlib import Path

import pytest

from floodgauge.plans import ingest, traffic
from floodgauge.plans.ingest.sampling import sample_lines
from floodgauge.sources.captures import read_capture_lines, read_captures
from floodgauge.sources.catalog import MalformedCatalogError
from tests.support.building import line
from tests.support.comparing import (
    assert_matches_sql,
    assert_same_rows,
    run_sql_as_dicts,
)
from tests.support.plans import get_executed_plan

FILES = {
    "a flood+[1].csv": [line(packets=count) for count in range(300)],
    "http.csv.gz": ['"stime";"flgs"', line(attack=0)],
    "udp.csv": ["", *(line(protocol="udp", packets=count) for count in range(100))],
}


@pytest.fixture(scope="module")
def text_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("text")
    for name, lines in FILES.items():
        content = "".join(f"{text}\r\n" for text in lines).encode()
        (folder / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )
    (folder / "ports.csv").write_text(
        '"port","protocol"\n80,"TCP","Old"\n80,"TCP","Web"\n'
    )
    return str(folder)


def lines_in(folder: Path) -> list[str]:
    return [
        text
        for part_file in folder.glob("part-*")
        for text in part_file.read_text().splitlines()
    ]


def test_lines_are_numbered_in_order_across_splits_and_files(spark, text_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "7000")
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    file_lines = [(name, text) for name, lines in FILES.items() for text in lines]
    expected = [(line_id, *entry) for line_id, entry in enumerate(file_lines, 1)]
    assert_same_rows(read_capture_lines(session, text_dir), expected)


def test_query_without_line_ids_scans_and_splits_once(spark, text_dir):
    plan = get_executed_plan(read_captures(spark, text_dir).groupBy("is_ddos").count())
    assert plan.count("FileScan text") == 1
    assert plan.count("split(") == 1


def test_report_reads_captures_and_catalog_as_text(spark, text_dir):
    report_df = traffic.attacked_services_report(spark, text_dir)
    labels = [row.label for row in sorted(report_df.collect())]
    assert labels == [
        "80 - tcp (50.00%) - Web",
        "80 - tcp (50.00%) - Old",
        "other - other",
    ]


def test_strict_load_rejects_catalog_with_header(spark, text_dir):
    with pytest.raises(
        MalformedCatalogError, match="1 malformed lines, the first is line 1"
    ):
        ingest.port_catalog_load(spark, text_dir, strict=True)


def test_strict_load_accepts_valid_catalog(spark, tmp_path, capsys):
    (tmp_path / "ports.csv").write_text('22,"TCP","Shell"\n')
    catalog_df = ingest.port_catalog_load(spark, str(tmp_path), strict=True)
    assert_same_rows(catalog_df, [(1, 22, "tcp", "Shell")])
    assert "Kept 1 catalogue entries" in capsys.readouterr().out


def test_error_message_identifies_missing_input(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no capture files"):
        traffic.traffic_share_report(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="no port catalogue"):
        ingest.port_catalog_load(spark, str(tmp_path))


def test_ingested_output_can_replace_raw_captures_as_input(
    spark, awkward, tmp_path, capsys
):
    records_df = ingest.capture_ingest(spark, awkward, str(tmp_path))
    assert f"Kept {records_df.count()} records" in capsys.readouterr().out
    assert "split(" not in get_executed_plan(read_captures(spark, str(tmp_path)))
    report_df = traffic.attacked_services_report(spark, str(tmp_path))
    assert_matches_sql(report_df, awkward, "attacked_services_report")


def test_sample_folder_contains_sampled_lines_and_is_usable_as_input(
    spark, text_dir, tmp_path
):
    sampled_rows = ingest.capture_sample(
        spark, text_dir, str(tmp_path), single_file=True
    ).collect()
    for name in ("a flood+[1]", "udp"):
        folder = tmp_path / f"{name}-sampled"
        expected_lines = [
            row.line for row in sampled_rows if row.file_name == f"{name}.csv"
        ]
        assert expected_lines and sorted(lines_in(folder)) == sorted(expected_lines)
        assert len(list(folder.glob("part-*"))) == 1
    top_service = min(traffic.attacked_services_report(spark, str(tmp_path)).collect())
    assert top_service.records == len(lines_in(tmp_path / "a flood+[1]-sampled"))


def test_samples_in_input_folder_can_be_selected_by_path(spark, tmp_path):
    def read_file_names(paths):
        return {row.file_name for row in read_capture_lines(spark, paths).collect()}

    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_text("\n".join([line()] * 200))
    (tmp_path / "ports.csv").write_text('80,"TCP","Web"')
    sample_count = ingest.capture_sample(spark, str(tmp_path), str(tmp_path)).count()
    assert (
        read_file_names(str(tmp_path))
        == read_file_names(f"{tmp_path}/*.csv")
        == {"a.csv", "b.csv"}
    )
    assert read_file_names(f"{tmp_path}/a-sampled") == {"a-sampled"}
    assert read_file_names(f"{tmp_path}/{{a,c}}.csv,{tmp_path}/b-sampled") == {
        "a.csv",
        "b-sampled",
    }
    top_service = min(
        traffic.attacked_services_report(spark, f"{tmp_path}/*-sampled").collect()
    )
    assert (top_service.records, top_service.description) == (sample_count, "Web")
    with pytest.raises(FileNotFoundError, match="c.csv"):
        read_file_names(f"{tmp_path}/a.csv,{tmp_path}/c.csv")


def test_each_file_gets_separate_sample_folder(spark, tmp_path):
    (tmp_path / "a.csv").write_text("plain")
    (tmp_path / "a.csv.gz").write_bytes(gzip.compress(b"packed"))
    (tmp_path / "empty.csv").write_text("")
    ingest.capture_sample(spark, str(tmp_path), str(tmp_path / "out"), fraction=1.0)
    assert sorted(map(lines_in, tmp_path.glob("out/*-sampled"))) == [
        [],
        ["packed"],
        ["plain"],
    ]


def test_sample_does_not_overwrite_existing_output(spark, text_dir, tmp_path):
    (tmp_path / "udp-sampled").mkdir()
    with pytest.raises(FileExistsError):
        ingest.capture_sample(spark, text_dir, str(tmp_path))


def test_samples_ten_percent_of_each_file_regardless_of_partitioning(spark, recorded):
    lines_df = read_capture_lines(spark, recorded)
    all_rows = lines_df.collect()
    sampled_rows = ingest.capture_sample(spark, recorded).collect()
    assert set(sampled_rows) <= set(all_rows) and len(set(sampled_rows)) == len(
        sampled_rows
    )
    for key_func in (lambda row: row.file_name, lambda row: row.line_id % 10):
        sample_counts = Counter(map(key_func, sampled_rows))
        for group, size in Counter(map(key_func, all_rows)).items():
            assert abs(sample_counts[group] - size / 10) <= 1.5 * math.sqrt(size) + 2
    assert_same_rows(sample_lines(lines_df.repartition(7), 0.1, seed=0), sampled_rows)
    assert set(sample_lines(lines_df, 0.1, seed=1).collect()) != set(sampled_rows)


@pytest.mark.parametrize("folder", ["recorded", "awkward", "empty"])
def test_estimates_extrapolate_from_decoded_sample(spark, request, folder):
    input_dir = request.getfixturevalue(folder)
    sample_df = sample_lines(read_capture_lines(spark, input_dir), 0.1, seed=0)
    sampled_ids = {row.line_id for row in sample_df.collect()}
    groups_by_id = {
        row["line_id"]: ("DDoS" if row["is_ddos"] else "Legit", row["protocol"])
        for row in run_sql_as_dicts(input_dir, "capture_ingest")
    }
    true_counts = Counter(groups_by_id.values())
    sample_counts = Counter(
        groups_by_id[line_id] for line_id in sampled_ids & groups_by_id.keys()
    )
    estimates = ingest.sampled_study_estimates(spark, input_dir).collect()
    assert len({row[:2] for row in estimates}) == 4
    for row in estimates:
        count = sample_counts[row[:2]]
        assert row[2:] == (count, 10 * count, pytest.approx(math.sqrt(90 * count)))
        assert (
            abs(row.estimated_records - true_counts[row[:2]])
            <= 15 * math.sqrt(true_counts[row[:2]]) + 20
        )
