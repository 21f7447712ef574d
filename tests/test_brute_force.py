"""Test the iterative and approximate jobs against exact brute-force Python implementations."""

import operator
from collections import Counter
from fractions import Fraction
from functools import reduce
from statistics import fmean, pstdev

import pytest
from pyspark.sql.functions import col, lit, when

from floodgauge.functions.detector import WEIGHTS
from floodgauge.jobs import JOBS
from floodgauge.plans.distributions.ranks import estimate_quartiles
from floodgauge.plans.traffic.estimates import estimate_attackers, find_heavy_hitters
from tests.support import brute_force
from tests.support.comparing import assert_same_rows, run_sql_as_dicts
from tests.support.running import get_selected_param_values, run_concurrently


def check_trim(rows, input_dir):
    records = run_sql_as_dicts(input_dir, "usable_records")
    expected = []
    for key, values in brute_force.group_values_by_series(records).items():
        remaining, iterations = values, 0
        while iterations < 10 and 0 < len(
            inliers := brute_force.remove_iqr_outliers(remaining)
        ) < len(remaining):
            remaining, iterations = inliers, iterations + 1
        summary = (
            len(remaining),
            remaining[0],
            remaining[-1],
            fmean(remaining),
            pstdev(remaining),
        )
        expected.append((*key, len(values), iterations, *summary))
    assert_same_rows(rows, expected)


def check_campaigns(rows, input_dir):
    attacks = [
        row for row in run_sql_as_dicts(input_dir, "usable_records") if row["is_ddos"]
    ]
    edges = {(row["source_address"], row["destination_address"]) for row in attacks}
    campaign_by_host = brute_force.find_connected_components(edges)
    host_sets = (
        campaign_by_host,
        {source for source, _ in edges},
        {target for _, target in edges},
    )
    sizes = [Counter(campaign_by_host[host] for host in hosts) for hosts in host_sets]
    assert_same_rows(
        rows,
        [
            (host, name, *(size[name] for size in sizes))
            for host, name in campaign_by_host.items()
        ],
    )


def check_cross_validation(rows, input_dir):
    records = run_sql_as_dicts(input_dir, "usable_records")
    feature_rows = run_sql_as_dicts(input_dir, "featured_records")

    def evaluate_fold(fold):
        train_rows = [row for row in records if row["source_port"] % 5 != fold]
        holdout_rows = [row for row in feature_rows if row["source_port"] % 5 == fold]
        score = brute_force.fit_scorer(train_rows)
        return brute_force.compute_confusion_matrix(
            holdout_rows, lambda row: score(row) > 0.5
        )

    assert_same_rows(rows, [(fold, *evaluate_fold(fold)) for fold in range(5)])


def check_weight_selection(rows, input_dir):
    scored_rows, selected, expected = (
        run_sql_as_dicts(input_dir, "record_scores"),
        list(WEIGHTS),
        [],
    )

    def evaluate_without(removed):
        names = [name for name in selected if name != removed]
        tp, fp, fn, tn = brute_force.compute_confusion_matrix(
            scored_rows,
            lambda row: reduce(operator.add, map(row.get, names)) / len(names) > 0.5,
        )
        return (
            removed,
            tp,
            fp,
            fn,
            tn,
            (Fraction(tp, tp + fn) + Fraction(tn, tn + fp)) / 2,
        )

    for step in range(8 if len({row["is_ddos"] for row in scored_rows}) == 2 else 0):
        *best, accuracy = max(
            map(evaluate_without, sorted(selected) if step else [None]),
            key=lambda t: t[-1],
        )
        expected.append((step, *best, float(accuracy)))
        selected = [name for name in selected if name != best[0]]
    assert_same_rows(rows, expected)


def check_quartile_estimates(rows, input_dir):
    series = brute_force.group_values_by_series(
        run_sql_as_dicts(input_dir, "usable_records")
    )
    assert sorted(row[:2] for row in rows) == sorted(series)
    for row in rows:
        values = series[row[:2]]
        rank_tolerance = int(0.001 * row.n + 2)
        assert (row.n, row.min_value, row.max_value) == (
            len(values),
            values[0],
            values[-1],
        )
        for k, estimate in enumerate((row.q1, row.q2, row.q3), 1):
            index = k * row.n // 4
            assert (
                estimate
                in values[max(0, index - rank_tolerance) : index + rank_tolerance + 1]
            )


def check_attacker_estimates(rows, input_dir):
    attacks = [
        row for row in run_sql_as_dicts(input_dir, "usable_records") if row["is_ddos"]
    ]
    by_host = brute_force.group_by_key(attacks, lambda row: row["destination_address"])
    assert sorted(row[:2] for row in rows) == sorted(
        (host, len(by_host[host])) for host in by_host
    )
    for row in rows:
        flows = set(map(brute_force.flow_of, by_host[row.destination_address]))
        assert row.flows == pytest.approx(len(flows), rel=0.05)
        assert row.sources == pytest.approx(len({flow[0] for flow in flows}), rel=0.05)


def check_heavy_hitters(rows, input_dir):
    records = run_sql_as_dicts(input_dir, "usable_records")
    counts = Counter()
    for row in records:
        counts["source", row["source_address"]] += 1
        counts["destination", row["destination_address"]] += 1
        counts["service", f"{row['destination_port']} - {row['protocol']}"] += 1
    estimates = {row[:2]: row.estimated_records for row in rows}
    assert {
        item for item in counts if counts[item] >= 0.005 * len(records)
    } <= estimates.keys()
    for item, estimate in estimates.items():
        assert counts[item] >= 0.004 * len(records)
        assert abs(estimate - counts[item]) <= 0.001 * len(records)


CHECKS = {
    "iterated_outlier_trim": check_trim,
    "attack_campaigns": check_campaigns,
    "detector_cross_validation": check_cross_validation,
    "detector_weight_selection": check_weight_selection,
    "approx_record_quartiles": check_quartile_estimates,
    "approx_distinct_attackers": check_attacker_estimates,
    "approx_heavy_hitters": check_heavy_hitters,
}
CASES = [
    (job, dataset) for job in CHECKS for dataset in ("recorded", "awkward", "empty")
]


@pytest.fixture(scope="module")
def checked(request, spark, strained, recorded, awkward, empty):
    inputs = {
        "recorded": (spark, recorded),
        "awkward": (strained, awkward),
        "empty": (spark, empty),
    }

    def check_case(case):
        job, dataset = case
        session, input_dir = inputs[dataset]
        CHECKS[job](JOBS[job](session, input_dir).collect(), input_dir)

    return run_concurrently(check_case, get_selected_param_values(request, "case"))


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_job_matches_brute_force(checked, case):
    checked[case].result()


@pytest.fixture(scope="module")
def spoofed(spark):
    """Return 200,000 synthetic records for one host, with enough sources to saturate any sketch."""
    row_id = col("id")
    source = when(row_id % 200 == 0, "at the share").when(
        row_id % 400 == 1, "half of it"
    )
    return spark.range(200_000, numPartitions=5).select(
        source.otherwise(row_id.cast("string")).alias("source_address"),
        row_id.alias("source_port"),
        lit("").alias("destination_address"),
        lit(80).alias("destination_port"),
        lit("udp").alias("protocol"),
    )


def test_saturated_distinct_count_sketches_stay_accurate_and_ignore_duplicates(spoofed):
    baseline = estimate_attackers(spoofed).first()
    assert baseline.sources == pytest.approx(198_502, rel=0.05)
    assert baseline.flows == pytest.approx(200_000, rel=0.05)
    with_duplicates = estimate_attackers(spoofed.union(spoofed).repartition(3)).first()
    assert with_duplicates == ("", 400_000, baseline.sources, baseline.flows)


def test_saturated_frequent_item_sketches_report_item_exactly_at_threshold(spoofed):
    estimates = {
        row.item: row.estimated_records for row in find_heavy_hitters(spoofed).collect()
    }
    assert estimates.pop("at the share") == pytest.approx(1000, abs=60)
    assert estimates == {"": 200_000, "80 - udp": 200_000}


def test_saturated_quantile_sketches_stay_within_rank_error_bound(spoofed):
    row_id = col("source_port")
    constant_columns = {"is_ddos": lit(True), "duration": lit(0.0)}
    df = spoofed.withColumns(
        constant_columns | dict.fromkeys(("packets", "bytes", "rate"), row_id)
    )
    quartiles = estimate_quartiles(df).collect()
    assert sorted(row.variable for row in quartiles) == ["bytes", "packets", "rate"]
    for row in quartiles:
        assert (row.q1, row.q2, row.q3) == pytest.approx(
            (50_000, 100_000, 150_000), abs=200
        )
