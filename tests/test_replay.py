"""Tests for capture replay: materialized rows and edge cases. All traffic is synthetic."""

import pytest
from pyspark.sql.functions import count, count_if

from floodgauge.schema import FLOW_KEY, FLOW_KEY_SCHEMA, MEASURES, TOTALS
from floodgauge.sources.workspace import create_local_dataframe
from floodgauge.streaming.rehearsal import (
    compute_live_verdicts,
    replayed_capture_evaluation,
)
from floodgauge.streaming.totals import with_initial_totals
from tests.support.building import line, make_record, write_table
from tests.support.comparing import assert_same_rows
from tests.support.passes import rows_moved

# Three weights are 0, so this record is flagged only while its flow has flood-like rates.
BORDERLINE_FLOW = {
    "destination_address": "198.51.100.9",
    "destination_port": 443,
    "rate": 500.0,
}
BURST_FLOW = BORDERLINE_FLOW | {"packets": 9000, "bytes": 10**7}


def create_batch_df(spark, overrides):
    """Create a batch with one record per dict of field overrides, in the given order."""
    columns = (*FLOW_KEY, *MEASURES, "rate")
    rows = [
        (*map(make_record(**fields).get, columns), True, 0, line_id)
        for line_id, fields in enumerate(overrides)
    ]
    measures_schema = "packets bigint, bytes bigint, duration double, rate double"
    schema = f"{FLOW_KEY_SCHEMA}, {measures_schema}, is_ddos boolean, delivery int, line_id bigint"
    return with_initial_totals(create_local_dataframe(spark, rows, schema))


def count_flagged_per_port(spark, batch, previous_batch=()):
    """Return the number of evaluated and flagged records for each source port."""
    previous_totals_df = create_batch_df(spark, previous_batch).select(
        *FLOW_KEY, *TOTALS
    )
    by_port = compute_live_verdicts(
        create_batch_df(spark, batch), previous_totals_df
    ).groupBy("source_port")
    return by_port.agg(count("*"), count_if("live_flagged")).collect()


@pytest.mark.parametrize("flood", [0, 60])
def test_materializes_only_records_of_skewed_flows(strained, flood):
    batch = [{"source_port": port} for port in range(100)] + [
        {"source_port": 999}
    ] * flood
    with rows_moved(strained) as row_counts:
        port_counts = count_flagged_per_port(strained, batch)
    assert sum(flagged for _, _, flagged in port_counts) == len(batch)
    assert row_counts["written"] == flood


@pytest.mark.parametrize("size", [3, 60], ids=["whole flows", "flows in runs"])
def test_burst_affects_only_later_records_in_same_flow(strained, size):
    def make_steady_flow(port):
        return [BORDERLINE_FLOW | {"source_port": port}] * size

    previous_batch = [BURST_FLOW | {"source_port": 1}, BURST_FLOW | {"source_port": 4}]
    batch = [
        *make_steady_flow(1),
        *make_steady_flow(2),
        *make_steady_flow(3),
        BURST_FLOW | {"source_port": 3},
        *make_steady_flow(3),
    ]
    expected = [(1, size, 0), (2, size, size), (3, 2 * size + 1, size)]
    assert_same_rows(count_flagged_per_port(strained, batch, previous_batch), expected)


def test_record_with_incomplete_flow_key_gets_no_verdict(strained):
    batch = [{"source_port": 1}, {"source_address": None}] + [
        {"source_port": None}
    ] * 60
    assert_same_rows(count_flagged_per_port(strained, batch), [(1, 1, 1)])


def test_replay_counts_duplicates_and_skips_malformed_lines(spark, tmp_path):
    lines = [
        (1, line()),
        (1, line()),
        (None, line()),
        (2, line(source_port=1, duration=0)),
    ]
    lines += [(3, None), (4, ""), (5, line(source_port=None))]
    write_table(
        tmp_path,
        "capture_lines",
        [(line_id, "flood.csv", text) for line_id, text in lines],
    )
    assert_same_rows(
        replayed_capture_evaluation(spark, str(tmp_path)),
        [(True, True, "flagged", 3), (True, True, "unscored", 1)],
    )
