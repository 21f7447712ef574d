"""Test the generic operators against plain Python implementations on skewed and extreme input."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from floodgauge.operators.components import connected_components
from floodgauge.operators.hot_keys import join_lookup, with_key_aggregates
from floodgauge.operators.joins import JOIN_STRATEGIES, broadcast_join
from floodgauge.operators.ordering import with_range_buckets, with_ranks
from floodgauge.operators.quartiles import (
    compute_exact_quartiles,
    fit_trimmed_gaussians,
)
from floodgauge.operators.two_samples import areas_under_curve, kolmogorov_smirnov
from floodgauge.sources.workspace import create_local_dataframe, stored
from tests.support.brute_force import find_connected_components
from tests.support.comparing import assert_same_rows
from tests.support.plans import (
    get_max_partition_rows,
    get_executed_plan,
    forbid_plan_pattern,
)


def series(spark, groups):
    rows = [(name, float(value)) for name, values in groups.items() for value in values]
    return create_local_dataframe(
        spark, [*rows, ("only null", None)], "name string, x double"
    )


def skewed_df(spark):
    """Return 4,000 rows in eight partitions, where every other row has the hot key 0."""
    key = when(col("id") % 2 == 0, 0).otherwise(col("id") % 1000)
    return spark.range(4000, numPartitions=8).withColumn("key", key)


@pytest.mark.parametrize("splits", [8, 65_536])
def test_exact_quartiles_match_order_statistics(spark, splits):
    rng = random.Random(1)
    groups = {f"first {count}": range(count) for count in range(1, 10)} | {
        "spread": [rng.lognormvariate(0, 6) * rng.choice((-1, 1)) for _ in range(999)],
        "one cell": [1000 + rng.random() / 1000 for _ in range(500)],
        "neighbouring doubles": [1 + step * 2.0**-52 for step in range(200)] + [1.001],
        "mostly equal": [7] * 900 + [1, 2, 3000],
        "around zero": [-5e-324, -0.0, 0.0, 5e-324, 1e-320, 1e-300] * 3,
        "extreme": [-math.inf, -1.7e308, -1.699e308, 0, 1.699e308, 1.7e308, math.inf],
    }
    expected = []
    for name, values in groups.items():
        sorted_values, n = sorted(values), len(values)
        expected.append(
            (name, n, *(sorted_values[i] for i in (0, n // 4, n // 2, 3 * n // 4, -1)))
        )
    result_df = compute_exact_quartiles(
        series(spark, groups), ["x"], ["name"], splits
    ).drop("variable")
    assert sorted(row[:7] for row in result_df.collect()) == sorted(expected)


def test_groups_share_one_range_predicate_per_quartile(spark, monkeypatch):
    groups = {
        f"fold {fold}": [
            base + 7 * fold + step / 1e4 for base in (-500, 9, 3000) for step in steps
        ]
        for fold, steps in enumerate([range(8), [0, 0, 1, 1, 2]] * 5)
    }
    expected = [
        (name, *(sorted(values)[k * len(values) // 4] for k in (1, 2, 3)))
        for name, values in groups.items()
    ]
    forbid_plan_pattern(monkeypatch, spark, forbidden=r"Filter (.* OR ){3}")
    result_df = compute_exact_quartiles(stored(series(spark, groups)), ["x"], ["name"])
    assert sorted(result_df.select("name", "q1", "q2", "q3").collect()) == expected


def test_iqr_fences_are_exclusive_and_zero_iqr_drops_all_values(spark):
    groups = {"fenced": [-1, 2, 2, 3, 4, 4, 4, 7], "flat": [5, 5, 5, 5, 9]}
    gaussians_df = fit_trimmed_gaussians(series(spark, groups), ["x"], ["name"])
    assert_same_rows(
        gaussians_df.select(
            "name", "lower_fence", "upper_fence", "kept", "mean", "stddev"
        ),
        [
            ("fenced", -1.0, 7.0, 6, 19 / 6, math.sqrt(29) / 6),
            ("flat", 5.0, 5.0, 0, None, None),
        ],
    )


def test_key_aggregates_keep_hot_key_spread_across_partitions(strained):
    df = skewed_df(strained)
    key_counts = Counter(row.key for row in df.collect())
    result_df = with_key_aggregates(df, ["key"], {"size": F.count("*")})
    assert_same_rows(result_df, [(*row, key_counts[row.key]) for row in df.collect()])
    assert get_max_partition_rows(result_df) < key_counts[0] / 2


@pytest.mark.parametrize("strategy", JOIN_STRATEGIES)
def test_join_strategy_returns_all_matches_without_partition_skew(strained, strategy):
    df = skewed_df(strained)
    lookup_df = strained.range(900).select(
        col("id").alias("key"), (-col("id")).alias("negated")
    )
    joined_df = join_lookup(df, lookup_df, ["key"], JOIN_STRATEGIES[strategy])
    assert_same_rows(
        joined_df, [(key, row_id, -key) for row_id, key in df.collect() if key < 900]
    )
    assert get_max_partition_rows(joined_df) < 1000


def test_lookup_is_broadcast_only_within_threshold(spark, strained):
    def get_join_plan(session):
        lookup_df = session.range(9).toDF("key")
        return get_executed_plan(broadcast_join(skewed_df(session), lookup_df, ["key"]))

    assert "BroadcastHashJoin" in get_join_plan(spark)
    assert "Broadcast" not in get_join_plan(strained)


def test_ranking_splits_hot_key_across_partitions(strained):
    df = skewed_df(strained).withColumn("group", col("id") < 3900)
    expected = []
    for group in (True, False):
        members = sorted(
            (row.key, row.id) for row in df.collect() if row.group == group
        )
        expected += [
            (row_id, key, group, rank, len(members))
            for rank, (key, row_id) in enumerate(members)
        ]
    assert_same_rows(with_ranks(df, ["group"], ["key", "id"]), expected)
    assert (
        get_max_partition_rows(with_range_buckets(df, ["group"], ["key", "id"])) < 1500
    )


@pytest.mark.parametrize(
    "offset", [-30.0, 10_000.0], ids=["spread out", "in three grid cells"]
)
def test_auc_and_ks_statistic_match_brute_force(strained, offset):
    rng = random.Random(2)
    ddos = [offset + rng.randrange(40) for _ in range(150)] + [offset + 20] * 100
    legit = [offset + rng.randrange(10, 70) for _ in range(90)]
    rows = [(True, value) for value in ddos] + [(False, value) for value in legit]
    df = create_local_dataframe(strained, rows, "is_ddos boolean, x double")

    def ecdf(values, threshold):
        return sum(value <= threshold for value in values) / len(values)

    auc = sum((a > b) + (a == b) / 2 for a in ddos for b in legit) / (
        len(ddos) * len(legit)
    )
    ks_statistic = max(
        abs(ecdf(ddos, value) - ecdf(legit, value)) for value in ddos + legit
    )
    assert_same_rows(areas_under_curve(df, ["x"]), [("x", 250, 90, auc)])
    assert_same_rows(kolmogorov_smirnov(df, ["x"]), [("x", 250, 90, ks_statistic)])


@pytest.mark.parametrize("statistic", [areas_under_curve, kolmogorov_smirnov])
def test_two_sample_statistic_is_null_for_single_class(spark, statistic):
    df = create_local_dataframe(
        spark, [(True, 1.0), (True, 2.0)], "is_ddos boolean, x double"
    )
    assert_same_rows(statistic(df, ["x"]), [("x", 2, 0, None)])


def test_connected_components_handles_long_chains_and_hubs(strained):
    chain = random.Random(3).sample(range(1000, 1100), 100)
    edges = [*zip(chain, chain[1:]), *((500, leaf) for leaf in range(300, 400))]
    edges += [(7, 7), (1, 2), (2, 1), (1, 2)]
    result_df = connected_components(
        create_local_dataframe(strained, edges, "a bigint, b bigint")
    )
    assert_same_rows(
        result_df,
        [
            pair
            for pair in find_connected_components(edges).items()
            if pair[0] != pair[1]
        ],
    )
