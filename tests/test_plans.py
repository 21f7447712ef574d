"""Physical plan checks that determine whether a job scales to large captures."""

import re

import pytest

from floodgauge.plans import attacks, flows, traffic
from floodgauge.plans.traffic.services import get_top_services, rank_services
from floodgauge.sources.captures import read_captures
from floodgauge.sources.catalog import read_catalog
from tests.support.plans import get_executed_plan


@pytest.fixture(scope="module")
def verbose(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return session


def test_scan_uses_predicate_pushdown_and_column_pruning(verbose, recorded):
    plan = get_executed_plan(traffic.approx_distinct_attackers(verbose, recorded))
    pushed_filters, read_schema = re.search(
        r"PushedFilters: (.*), ReadSchema: struct<(.*)>", plan
    ).groups()
    assert (
        "In(protocol, [tcp,udp])" in pushed_filters and "(attack,1)" in pushed_filters
    )
    assert len(read_schema.split(",")) == 12


def test_record_flow_features_uses_single_shuffle(spark, recorded):
    assert (
        get_executed_plan(flows.record_flow_features(spark, recorded)).count("Exchange")
        == 1
    )


def test_top_services_and_remainder_share_single_scan(verbose, recorded):
    ranked_df = rank_services(
        read_captures(verbose, recorded), read_catalog(verbose, recorded)
    )
    assert (
        get_executed_plan(get_top_services(ranked_df)).count("capture_lines.parquet")
        == 1
    )


def test_top_sources_applies_window_group_limit_before_shuffle(spark, recorded):
    plan = get_executed_plan(attacks.top_sources_per_target(spark, recorded))
    assert re.search(r"WindowGroupLimit .*, 3, Partial", plan)
