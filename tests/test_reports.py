"""Tests for user-facing output: printed tables, labels, dashboard files and the CLI.

All lines and records are synthetic.
"""

import math

import pytest
from pyspark.sql.functions import col

from floodgauge import cli
from floodgauge.functions.text import format_rounded_percent, format_truncated_percent
from floodgauge.jobs import JOBS
from floodgauge.plans import detector, study, traffic
from floodgauge.plans.distributions.curves import compute_curve_points
from floodgauge.plans.study.variants import generate_join_trials
from floodgauge.sources.files import Location
from floodgauge.sources.summaries import SUMMARY_SCHEMAS, read_summary, write_summary
from floodgauge.sources.versioned import read_published
from floodgauge.sources.workspace import create_local_dataframe
from tests.support.building import timestamp_at, line, make_record, write_tables
from tests.support.comparing import assert_same_rows
from tests.support.plans import get_executed_plan

# No feature resembles a flood, so only the port and host contribute, giving a score of 0.25.
HIGH_VOLUME_FLOW = {"source_port": 2, "packets": 9000, "bytes": 10**7, "rate": 500}


@pytest.fixture(scope="module")
def small(tmp_path_factory) -> str:
    captures = [
        *[line()] * 4,
        *[line(attack=0)] * 3,
        *[line(**HIGH_VOLUME_FLOW, protocol="udp", start_time=timestamp_at(90.5))] * 2,
        line(**HIGH_VOLUME_FLOW, attack=0),
    ]
    records = [make_record()] * 4 + [
        make_record(protocol="udp"),
        make_record(destination_port=22),
    ]
    ports = ['80,"TCP","Web"', '80,"UDP","Web à la carte"', '22,"TCP","Shell"']
    return write_tables(
        tmp_path_factory.mktemp("small"), captures, records, ports=ports
    )


def test_percentages_are_rounded_half_up_or_truncated(spark):
    values_df = create_local_dataframe(
        spark, [(0.0,), (0.00009,), (2.675,), (99.999,), (100.0,)], "p double"
    )
    formatted_df = values_df.select(
        "p", format_rounded_percent(col("p"), 2), format_truncated_percent(col("p"), 5)
    )
    assert [row[1:] for row in sorted(formatted_df.collect())] == [
        ("0.00%", "0.0%"),
        ("0.00%", "0.000%"),
        ("2.68%", "2.675%"),
        ("100.00%", "99.99%"),
        ("100.00%", "100.0%"),
    ]


def test_confusion_matrix_has_predictions_as_rows_and_labels_as_columns(
    spark, small, capsys
):
    detector.detector_evaluation(spark, small)
    assert capsys.readouterr().out.splitlines() == [
        "|                    | Actually positive | Actually negative |",
        "| Predicted positive | 4                 | 3                 |",
        "| Predicted negative | 2                 | 1                 |",
    ]


def test_score_at_cutoff_is_flagged_only_when_inclusive(spark, small):
    assert detector.detector_evaluation(spark, small, cutoff=0.25).first() == (
        4,
        3,
        2,
        1,
        0,
    )
    inclusive_df = detector.detector_evaluation(
        spark, small, cutoff=0.25, inclusive=True
    )
    assert inclusive_df.first() == (6, 4, 0, 0, 0)


def test_services_table_is_printed_with_header(spark, small, capsys):
    traffic.services_text_table(spark, small)
    assert capsys.readouterr().out.splitlines() == [
        "| Service  | Description | Total records | Percentage |",
        "|----------|-------------|---------------|------------|",
        "| 80 - tcp | Web         | 4             | 66.66%     |",
        "| 80 - udp | Web à la carte | 1             | 16.66%     |",
        "| Other    | N/A         | 1             | 16.6%      |",
    ]


def test_attack_start_and_end_times_are_printed(spark, small, capsys):
    assert traffic.attack_time_span(spark, small).first().span_seconds == 90.5
    output = capsys.readouterr().out
    assert "2025-03-09 02:00:00" in output and "2025-03-09 02:01:30.5" in output


def test_curves_accept_custom_start_and_step(spark):
    schema = "traffic_type string, variable string, mean double, stddev double"
    fits_df = create_local_dataframe(
        spark, [("DDoS", "rate", 0.0, 1.0), ("Legit", "rate", 3.0, 0.0)], schema
    )
    points = sorted(compute_curve_points(fits_df, start=-25, step=0.5).collect())
    assert [point.x for point in points] == [i / 2 - 25 for i in range(101)]
    assert points[50].density == pytest.approx(1 / math.sqrt(2 * math.pi))


def test_dashboard_files_are_space_separated_and_can_be_refreshed(
    spark, small, tmp_path
):
    for input_dir in (write_tables(tmp_path / "earlier", [line()]), small):
        study.dashboard_export(spark, input_dir, str(tmp_path))

    def read_lines(name):
        return (tmp_path / f"{name}.csv").read_text(encoding="utf-8").splitlines()

    assert read_lines("traffic") == ["type count", "DDoS 6", "Legit 4"]
    assert read_lines("protocols") == ["protocol count", "TCP 4", "UDP 2"]
    assert read_lines("services") == [
        "service count description",
        '"80 - tcp" 4 Web',
        '"80 - udp" 2 "Web à la carte"',
        "Other 0 N/A",
    ]
    assert read_lines("ips") == [
        "ip total ddos",
        "192.168.100.3 29300.56640625 19533.359375",
    ]
    assert (
        read_lines("gaussians")[0] == "type mean stddev"
        and len(read_lines("gaussians")) == 13
    )


def test_external_summary_files_are_imported_but_never_overwritten(
    spark, small, tmp_path
):
    files = {
        "traffic.csv": 'type count\r\nDDoS 1\r\n"Legit" "2"\r\nDDoS 5\r\n',
        "services.csv": 'service count description\n"80 - tcp" 1 Web\n"80 - tcp" 2 web\n'
        '"" 1 "à ""b"""',
        "ips.csv": "ip total ddos\n",
        "gaussians.csv": "type mean stddev\nrate 1.5 2",
    }
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())
    expected = [
        ("traffic", "DDoS", "count", 6.0, None, 75.0),
        ("traffic", "Legit", "count", 2.0, None, 25.0),
        ("services", "80 - tcp", "count", 3.0, "*", 75.0),
        ("services", "", "count", 1.0, 'à "b"', 25.0),
        ("gaussians", "rate", "mean", 1.5, None, None),
        ("gaussians", "rate", "stddev", 2.0, None, None),
    ]
    assert_same_rows(study.dashboard_import(spark, str(tmp_path)), expected)
    with pytest.raises(FileExistsError, match="traffic.csv"):
        study.dashboard_export(spark, small, str(tmp_path))
    assert {
        file.name: file.read_bytes().decode() for file in tmp_path.iterdir()
    } == files


def test_summary_round_trip_preserves_special_characters_and_null_numbers(
    spark, tmp_path
):
    texts = [
        "",
        " ",
        " padded ",
        'say "hi"',
        "back\\",
        "#hash",
        "null",
        "監視 📡",
        "tab\t",
        "a\rb",
    ]
    summaries = {
        "services": [(text, i, text) for i, text in enumerate(texts)],
        "gaussians": [
            ("DDoS rate", None, None),
            ("", 1e-300, None),
            ("b", None, 0.1 + 0.2),
        ],
    }
    folder = Location(spark, tmp_path)
    for name, rows in summaries.items():
        write_summary(
            create_local_dataframe(spark, rows, SUMMARY_SCHEMAS[name]), folder, name
        )
        assert set(map(tuple, read_summary(folder, name).collect())) == set(rows)


def test_study_handles_extreme_counter_values(spark, tmp_path):
    captures = [line(packets=2**63 - 1, bytes=2**63 - 1)] * 2 + [
        line(duration="1e-320"),
        line(),
    ]
    metrics = study.full_study_run(spark, write_tables(tmp_path, captures)).collect()
    assert ("attacked_hosts_report", "192.168.100.3", "ddos_kb", 2.0**54) in metrics


def test_all_variants_return_same_rows_and_leave_nothing_cached(spark, awkward):
    timings = study.study_variant_timings(spark, awkward).collect()
    assert len({row.analysis for row in timings}) == 8
    assert len({row[:2] for row in timings}) == len(timings) == 30
    assert all(row.same_rows and row.result_rows and row.seconds > 0 for row in timings)
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_reported_join_strategy_matches_executed_plan(spark, strained):
    for session, expected in ((spark, "broadcast_join"), (strained, "shuffle_join")):
        join_args = session.range(90), session.range(9), ["id"]
        trials = list(
            generate_join_trials(
                "any", lambda join, join_args=join_args: join(*join_args), 0.0
            )
        )
        for trial in trials:
            assert ("Broadcast" in get_executed_plan(trial.plan())) == (
                trial.join_used == "broadcast_join"
            )
        (size_based_trial,) = (
            trial for trial in trials if trial.variant != trial.join_used
        )
        assert (
            size_based_trial.join_used == expected
            and size_based_trial.setup_seconds > 0
        )


def test_cli_runs_job_and_writes_to_requested_paths(spark, small, tmp_path, capsys):
    chart_dir = str(tmp_path / "chart")
    result_dir = str(tmp_path / "result")
    cli.main(
        [
            "traffic_share_report",
            small,
            "--output-dir",
            chart_dir,
            "--save",
            result_dir,
        ],
        spark,
    )
    assert "Legit traffic (40.0000%)" in capsys.readouterr().out
    for folder in (chart_dir, result_dir):
        published_df = read_published(spark, folder).select("traffic_type", "records")
        assert_same_rows(published_df, [("DDoS", 6), ("Legit", 4)])


def test_cli_exposes_every_job_with_typed_options():
    parser = cli.build_parser()
    assert [parser.parse_args([name, "folder"]).job for name in JOBS] == list(JOBS)
    options = parser.parse_args(
        ["detector_evaluation", "in", "--cutoff", "0.1", "--inclusive"]
    )
    assert (options.input_dir, options.cutoff, options.inclusive) == ("in", 0.1, True)
    assert parser.parse_args(["gaussian_curves", "in", "--step", "2"]).step == 2.0
