"""Test jobs on small synthetic edge-case datasets against manually calculated results."""

import math
from typing import NamedTuple

import pytest

from floodgauge.functions.confusion import classification_metrics
from floodgauge.functions.detector import FIXED_DETECTOR
from floodgauge.jobs import JOBS
from floodgauge.operators.reshape import alias_columns
from floodgauge.schema import FEATURES
from floodgauge.sources.workspace import create_local_dataframe
from tests.support.building import timestamp_at, line, make_record, write_tables
from tests.support.comparing import assert_same_rows
from tests.support.running import get_selected_param_values, run_concurrently

HOST = "192.168.100.3"

# All six features are far from the DDoS profile, so only port and host contribute: score 2/8.
OUTLIER_FLOW = {"source_port": 2, "packets": 9000, "bytes": 10**7, "rate": 500.0}
# The same outlier features with a different destination port and host, so the score is 0.
OTHER_DESTINATION_FLOW = OUTLIER_FLOW | {
    "destination_port": 22,
    "destination_address": "other",
}
ZERO_DURATION_FLOW = {"source_port": 3, "duration": 0.0}

# A true positive, a false positive, a false negative and two true negatives.
MIXED_FLOWS = [
    {},
    {"attack": 0},
    OUTLIER_FLOW,
    OUTLIER_FLOW | {"attack": 0},
    OTHER_DESTINATION_FLOW | {"attack": 0},
]
SERVICE_FLOWS = [{}] * 3 + [
    {"protocol": "udp"},
    {"destination_port": 22},
    {"destination_port": 9},
]
PORT_CATALOG_LINES = ["80,TCP,Old", "80,tcp,Web", "80,UDP,Web", "22,UDP,Shell"]
# Quartiles 3, 5 and 7 give exclusive IQR fences of -3 and 13, so the last value is an outlier.
PACKET_COUNT_FLOWS = [
    {"packets": count, "source_port": count} for count in (1, 2, 3, 4, 5, 6, 7, 13)
]


class Example(NamedTuple):
    """Input data and expected output for one job.

    Each entry in `rows` is written as a collector record, a capture line and a live line
    received at its `start_time`.
    """

    rows: list[dict]
    columns: str
    expected: list[tuple]
    where: str = "true"
    ports: list[str] = PORT_CATALOG_LINES


def make_flows_at(*seconds, **overrides):
    return [{"start_time": timestamp_at(second)} | overrides for second in seconds]


EXAMPLES = {
    "attack_episodes": Example(
        make_flows_at(0, 300, 600.000001)
        + make_flows_at(450, attack=0)
        + make_flows_at(1, source_address="b"),
        "episode_start span_seconds records sources total_bytes",
        [
            (timestamp_at(0), 300.0, 3, 2, 1620),
            (timestamp_at(600.000001), 0.0, 1, 1, 540),
        ],
    ),
    "peak_open_records": Example(
        [
            {
                "start_time": timestamp_at(start),
                "end_time": timestamp_at(end),
                "attack": label,
            }
            for start, end, label in [
                (0, 5, 1),
                (5, 9, 1),
                (7, 8, 0),
                (8, 9, 1),
                (7, 7, 1),
            ]
        ],
        "peak_open peak_at ddos_open",
        [(2, timestamp_at(7), 1)],
    ),
    "traffic_surges": Example(
        make_flows_at(0) * 60
        + make_flows_at(1800) * 10
        + make_flows_at(1860) * 10
        + make_flows_at(9000) * 9,
        "minute_start baseline is_surge",
        [
            (timestamp_at(0), 0.0, True),
            (timestamp_at(1800), 2.0, False),
            (timestamp_at(1860), 1 / 3, True),
        ]
        + [(timestamp_at(9000), 0.0, False)],
    ),
    "traffic_rollup": Example(
        make_flows_at(0, 3599)
        + make_flows_at(3600, attack=0)
        + make_flows_at(3600, protocol="udp"),
        "start_hour records flows total_bytes",
        [
            ("2025-03-09 02:00", 2, 1, 1080),
            ("2025-03-09 03:00", 2, 2, 1080),
            ("all", 4, 2, 2160),
        ],
        "traffic_type = 'all' AND protocol = 'all'",
    ),
    "target_source_spread": Example(
        make_flows_at(0, 299.9, 300)
        + make_flows_at(1, source_address="b")
        + make_flows_at(2, source_address="c"),
        "window_start records sources top_share entropy_bits",
        [(timestamp_at(0), 4, 3, 0.5, 1.5), (timestamp_at(300), 1, 1, 1.0, 0.0)],
    ),
    "top_sources_per_target": Example(
        [
            {"source_address": address, "bytes": size}
            for address, size in zip("dcba", (4, 2, 2, 2))
        ],
        "place source_address percent_of_target",
        [(1, "d", 40.0), (2, "a", 20.0), (3, "b", 20.0)],
    ),
    "record_scores": Example(
        [OUTLIER_FLOW, OTHER_DESTINATION_FLOW, ZERO_DURATION_FLOW],
        "record_id score flagged",
        [(1, 0.25, False), (2, 0.0, False)],
    ),
    "cutoff_sweep": Example(
        MIXED_FLOWS,
        "cutoff_percent tp fp at_cutoff balanced_accuracy is_best",
        [
            (0, 2, 2, 1, 2 / 3, True),
            (24, 2, 2, 0, 2 / 3, False),
            (25, 1, 1, 2, 7 / 12, False),
        ],
        "cutoff_percent IN (0, 24, 25)",
    ),
    "detection_delay": Example(
        make_flows_at(0, 2.5, 999, **OUTLIER_FLOW)
        + make_flows_at(1, **ZERO_DURATION_FLOW)
        + make_flows_at(2.5, 7),
        "episode_start flagged_records delay_seconds bytes_before",
        [(timestamp_at(0), 2, 2.5, 10_000_540), (timestamp_at(999), 0, None, 10**7)],
    ),
    "detector_quality": Example(
        [*MIXED_FLOWS, {"subcategory": " http "}],
        "item tp fp fn tn precision_rate recall specificity f1",
        [
            ("TCP", 1, 1, 1, 2, 0.5, 0.5, 2 / 3, 0.5),
            ("HTTP", 1, 0, 0, 0, 1.0, 1.0, None, 1.0),
        ],
        "slice_by = 'subcategory'",
    ),
    "detector_roc_auc": Example(
        MIXED_FLOWS,
        "predictor auc",
        [("score", 4 / 6), ("w_port", 4 / 6), ("w_bytes", 3.5 / 6)],
        "predictor IN ('score', 'w_port', 'w_bytes')",
    ),
    "score_calibration": Example(
        MIXED_FLOWS,
        "bin records mean_score ddos_share squared_error",
        [(0, 1, 0.0, 0.0, 0.0), (2, 2, 0.25, 0.5, (0.75**2 + 0.25**2) / 2)],
        "bin < 5",
    ),
    "class_separation": Example(
        MIXED_FLOWS,
        "ddos_records legit_records distance",
        [(2, 3, 1 / 6)],
        "feature = 'packets'",
    ),
    "feature_correlations": Example(
        [{"packets": count, "bytes": size} for count, size in [(1, 1), (2, 3), (3, 2)]],
        "feature_b correlation",
        [("bytes", 0.5), ("rate", None)],
        "feature_a = 'packets' AND feature_b IN ('bytes', 'rate')",
    ),
    "record_distributions": Example(
        PACKET_COUNT_FLOWS,
        "q1 q2 q3 upper_fence kept mean stddev",
        [(3.0, 5.0, 7.0, 13.0, 7, 4.0, 2.0)],
        "variable = 'packets'",
    ),
    "gaussian_fit_check": Example(
        PACKET_COUNT_FLOWS,
        "band observed",
        list(zip(range(-4, 4), (0, 0, 1, 2, 2, 2, 0, 1))),
        "variable = 'packets'",
    ),
    "gaussian_curves": Example(
        PACKET_COUNT_FLOWS,
        "x density",
        [(4.0, 1 / math.sqrt(8 * math.pi))],
        "variable = 'packets' AND point_no = 40",
    ),
    "record_outlier_cleaning": Example(
        PACKET_COUNT_FLOWS, "record_id", [(8,)], "packets IS NULL AND bytes IS NULL"
    ),
    "record_value_ranks": Example(
        [{}, {"bytes": 16}, {}, ZERO_DURATION_FLOW, {"attack": 0}],
        "record_id byte_rate value_index class_size",
        [(2, 1.0, 0, 3), (1, 33.75, 1, 3), (3, 33.75, 2, 3), (5, 33.75, 0, 1)],
    ),
    "detector_fit": Example(
        PACKET_COUNT_FLOWS,
        "parameter_name chosen mean stddev",
        [
            ("port", "80", None, None),
            ("address_1", HOST, None, None),
            ("packets", None, 4.0, 2.0),
        ],
        "parameter_name NOT LIKE 'flow%'",
    ),
    "fitted_record_scores": Example(
        PACKET_COUNT_FLOWS,
        "line_id w_port w_packets w_bytes",
        [(1, 1.0, 0.5, 0.0), (4, 1.0, 1.0, 0.0), (8, 1.0, 0.0, 0.0)],
        "line_id IN (1, 4, 8)",
    ),
    # Only two fitted features have nonzero variance, so no score can exceed 0.5.
    "detector_holdout_evaluation": Example(
        [*PACKET_COUNT_FLOWS, {"source_port": 99, "duration": 0.0, "attack": 0}],
        "data_set tp fn tn unscored",
        [("training", 0, 8, 0, 1), ("holdout", 0, 8, 0, 1)],
    ),
    # Only the rate varies: mean 2 for attacks and 4 otherwise, both with standard deviation 1.
    "gaussian_bayes_detector": Example(
        [
            {"rate": 1.0},
            {"rate": 3.0},
            {"rate": 3.0, "attack": 0},
            {"rate": 5.0, "attack": 0},
        ],
        "record_id log_odds flagged",
        [(1, 4.0, True), (2, 0.0, False), (3, 0.0, False), (4, -4.0, False)],
    ),
    "flow_rates": Example(
        [
            {"attack": 0},
            {"attack": 0, "duration": 8.0},
            {"duration": 0.0},
            ZERO_DURATION_FLOW,
        ],
        "is_ddos records flow_rate flow_byte_rate",
        [(False, 2, 0.5, 45.0)],
    ),
    "record_flow_features": Example(
        [{}, {"duration": -1.0}, ZERO_DURATION_FLOW],
        "record_id byte_rate flow_rate",
        [(1, 33.75, 0.375), (2, 0.0, 0.375)],
    ),
    "unscored_flows": Example(
        [
            {},
            {"duration": 0.0},
            ZERO_DURATION_FLOW,
            ZERO_DURATION_FLOW | {"attack": None},
        ],
        "source_port records ddos_records total_bytes",
        [(3, 2, 1, 1080)],
    ),
    "flow_rate_distributions": Example(
        [
            {"packets": 16},
            {"packets": 16, "attack": 0},
            {"packets": 48, "source_port": 1},
            ZERO_DURATION_FLOW,
        ],
        "traffic_type flows mean stddev",
        [("DDoS", 2, 2.0, 1.0)],
        "variable = 'flow_rate'",
    ),
    "flow_label_conflicts": Example(
        make_flows_at(5, 1)
        + make_flows_at(1, attack=None)
        + make_flows_at(9, source_port=1),
        "ddos_records legit_records label_changes first_change",
        [(2, 1, 2, timestamp_at(1))],
    ),
    "record_consistency_audit": Example(
        [
            {"source_port": 65535, "end_time": timestamp_at(0), "duration": 0.0},
            {"source_port": 65536, "packets": 0, "attack": None},
            {"rate": math.nan, "source_bytes": 1, "destination_bytes": 1, "attack": 2},
        ],
        "rule_name violations first_record_id",
        [("port_range", 1, 2), ("not_positive", 1, 2), ("label", 2, 2)]
        + [("not_finite", 1, 3), ("byte_sides", 1, 3)],
        "violations > 0",
    ),
    "resent_record_audit": Example(
        [
            {"rate": math.nan},
            {},
            {"rate": math.nan},
            {"rate": math.nan},
            *[{"bytes": None}] * 2,
        ],
        "first_record_id last_record_id copies extra_bytes",
        [(1, 4, 3, 1080), (5, 6, 2, None)],
    ),
    "class_duration_counts": Example(
        [
            {},
            ZERO_DURATION_FLOW,
            {"attack": 2},
            {"protocol": "TCP"},
            {"rate": math.inf},
        ],
        "records ddos_records legit_records ddos_timed legit_timed unusable",
        [(3, 2, 1, 1, 1, 2)],
    ),
    "capture_reject_counts": Example(
        [{}, {}, {"protocol": "arp", "bytes": None}, {"bytes": None}],
        "outcome line_count first_line_id percent",
        [("kept", 2, 1, 50.0), ("protocol", 1, 3, 25.0), ("bytes", 1, 4, 25.0)],
    ),
    "port_catalog_strict_check": Example(
        [],
        "line_no reason",
        [(2, "port"), (3, "short")],
        ports=["1,a,b", "1-2,a,b", '3,a,""'],
    ),
    "attack_protocol_report": Example(
        [{}, {}, {"protocol": "udp"}, {"attack": 0}],
        "percent_of_all label",
        [(50.0, "TCP: (66.67%)"), (25.0, "UDP: (33.33%)")],
    ),
    "host_traffic_totals": Example(
        [
            {"bytes": 512},
            {"bytes": 1536, "attack": 0},
            {"bytes": 0, "destination_address": ""},
        ],
        "destination_address ddos_kb total_kb ddos_percent",
        [(HOST, 0.5, 2.0, 25.0), ("", 0.0, 0.0, None)],
    ),
    "attacked_hosts_report": Example(
        [{"destination_address": address, "bytes": 1024} for address in "fedcba"]
        + [{"destination_address": "g", "bytes": 2048}],
        "chart_order destination_address",
        list(enumerate("abcdg", 1)),
    ),
    "attacked_hosts_chart": Example(
        [{"bytes": 512}, {"bytes": 1536, "attack": 0}],
        "measure kb",
        [("DDoS", 0.5), ("Total", 2.0)],
    ),
    "attacked_services_ranking": Example(
        SERVICE_FLOWS,
        "place line_no records matched_total",
        [(1, 2, 3, 7), (2, 1, 3, 7), (3, 3, 1, 7)],
    ),
    "attacked_services_lookup": Example(
        SERVICE_FLOWS,
        "protocol description records",
        [("tcp", "Web", 3), ("udp", "Web", 1)],
    ),
    "attacked_port_shares": Example(
        SERVICE_FLOWS,
        "destination_port records percent_of_total description",
        [(80, 7, 100.0, "*")],
    ),
    "unlisted_attacked_services": Example(
        SERVICE_FLOWS,
        "destination_port percent_of_ddos port_listed",
        [(22, 100 / 6, True), (9, 100 / 6, False)],
    ),
    "live_service_counts": Example(
        SERVICE_FLOWS,
        "destination_port description total_packets",
        [(80, "Web", 18), (80, "Web", 6), (22, None, 6), (9, None, 6)],
    ),
    "live_records_decode": Example(
        [{"end_time": None, "attack": None}, {"protocol": "arp"}],
        "line_id rate",
        [(1, 0.25)],
    ),
    # Records end at second 16, so arrivals strictly after second 316 are late.
    "live_target_windows": Example(
        make_flows_at(316, 316.000001),
        "window_start records",
        [(timestamp_at(-30), 1), (timestamp_at(0), 1)],
    ),
    "live_feed_health": Example(
        make_flows_at(316, 316.5) + make_flows_at(0, protocol="arp"),
        "minute_start received rejected late max_delay_seconds",
        [(timestamp_at(300), 2, 0, 1, 300.5), (timestamp_at(0), 1, 1, 0, None)],
    ),
    "live_feature_drift": Example(
        PACKET_COUNT_FLOWS,
        "band capture_share live_values",
        [(0, 3 / 8, 3), (1, 2 / 8, 2), (2, 2 / 8, 2), (3, 1 / 8, 1)],
        "variable = 'packets'",
    ),
    "live_fitted_scores": Example(
        [OUTLIER_FLOW | {"attack": 0}, OTHER_DESTINATION_FLOW],
        "destination_port fixed_score fitted_score",
        [(80, 0.25, 0.0), (22, 0.0, 0.25)],
    ),
    "live_socket_monitor": Example(
        [OUTLIER_FLOW, OTHER_DESTINATION_FLOW],
        "score flagged",
        [(0.25, False), (0.0, False)],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("examples")

    def run_example(job):
        example = EXAMPLES[job]
        records = [make_record(**overrides) for overrides in example.rows]
        lines = [line(**overrides) for overrides in example.rows]
        live_rows = [
            (line_id, record["start_time"], text)
            for line_id, (record, text) in enumerate(zip(records, lines), 1)
        ]
        result_df = JOBS[job](
            spark, write_tables(root / job, lines, records, live_rows, example.ports)
        )
        return result_df.filter(example.where).select(example.columns.split()).collect()

    return run_concurrently(run_example, get_selected_param_values(request, "job"))


@pytest.mark.parametrize("job", EXAMPLES)
def test_job_returns_expected_rows(results, job):
    assert_same_rows(results[job].result(), EXAMPLES[job].expected)


def test_weights_decay_from_one_at_mean_to_zero_at_three_stddevs(spark):
    weight_by_z_score = {0: 1.0, 1.5: 0.5, -1.5: 0.5, 3: 0.0, -4: 0.0}
    profiles = [FIXED_DETECTOR.profiles[feature] for feature in FEATURES]
    rows = [
        (80, "other", *(mean + z * stddev for mean, stddev in profiles))
        for z in weight_by_z_score
    ]
    features_ddl = ", ".join(f"{feature} double" for feature in FEATURES)
    schema = f"destination_port bigint, destination_address string, {features_ddl}"
    input_df = create_local_dataframe(spark, rows, schema)
    actual_rows = input_df.select(
        *alias_columns(FIXED_DETECTOR.weights()), FIXED_DETECTOR.score()
    ).collect()
    for row, weight in zip(actual_rows, weight_by_z_score.values(), strict=True):
        assert tuple(row) == pytest.approx((1, 0, *[weight] * 6, (1 + 6 * weight) / 8))


def test_classification_metrics_with_large_counts(spark):
    counts = (38_288_961, 0, 241_943, 1259)
    confusion_df = create_local_dataframe(
        spark, [counts], "tp long, fp long, fn long, tn long"
    )
    metrics = confusion_df.select(*alias_columns(classification_metrics())).first()
    assert tuple(metrics) == pytest.approx((1.0, 0.99372, 1.0, 0.99685), abs=5e-6)
