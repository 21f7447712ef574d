"""Per-flow packet and byte rates, computed only from records with a positive duration."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    isnotnull,
    try_sum,
    when,
)

from floodgauge.functions.arithmetic import sum_as_double
from floodgauge.functions.features import (
    derived_features,
    has_positive_duration,
    sum_measures,
)
from floodgauge.operators.hot_keys import Join, join_lookup, with_key_aggregates
from floodgauge.operators.reshape import alias_columns
from floodgauge.schema import FEATURES, FLOW_KEY, MEASURES, TOTALS
from floodgauge.sources.collector import read_records


def aggregate_flows(
    records: DataFrame, extra_group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per flow with its totals and rates, labelled DDoS if any record is DDoS.

    A total that overflows its column type is null; the flow's other metrics are unaffected.
    """
    total_packets, total_bytes, total_duration = (
        sum_as_double(col(measure)) for measure in MEASURES
    )
    flows = records.filter(has_positive_duration()).groupBy(
        *FLOW_KEY, *extra_group_cols
    )
    return flows.agg(
        bool_or("is_ddos").alias("is_ddos"),
        count("*").alias("records"),
        *(
            try_sum(measure).alias(total)
            for measure, total in zip(MEASURES, TOTALS, strict=True)
        ),
        (total_packets / total_duration).alias("flow_rate"),
        (total_bytes / total_duration).alias("flow_byte_rate"),
    )


def with_features(
    records: DataFrame, join: Join | None = None, **flow_aggs: Column
) -> DataFrame:
    """Add `byte_rate`, the two flow rates and `is_scorable` to every record.

    A record is scorable if its flow has rates, which requires at least one positive-duration
    record. Totals are computed over a window with a single shuffle unless a `join` strategy is
    given. Additional aggregates in `flow_aggs` share that shuffle.
    """
    totals = {
        total: sum_as_double(when(has_positive_duration(), col(measure)))
        for total, measure in zip(TOTALS, MEASURES, strict=True)
    }
    if join is None:
        with_totals = with_key_aggregates(records, FLOW_KEY, totals | flow_aggs)
    else:
        flows = records.groupBy(*FLOW_KEY).agg(*alias_columns(totals | flow_aggs))
        with_totals = join_lookup(records, flows, FLOW_KEY, join)
    derived_cols = derived_features() | {"is_scorable": isnotnull("total_duration")}
    return with_totals.withColumns(derived_cols).drop(*TOTALS)


def get_scorable_features(records: DataFrame) -> DataFrame:
    """Return the records that have all six features."""
    return with_features(records).filter("is_scorable").drop("is_scorable")


def find_flows_without_duration(records: DataFrame) -> DataFrame:
    flows = records.groupBy(*FLOW_KEY).agg(
        count("*").alias("records"),
        count_if("is_ddos").alias("ddos_records"),
        *sum_measures("bytes"),
        bool_or(has_positive_duration()).alias("has_rates"),
    )
    return flows.filter(~col("has_rates")).drop("has_rates")


def flow_rates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate the collector records into flows, each with totals, rates and a label."""
    return aggregate_flows(read_records(spark, input_dir))


def record_flow_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the detector's six input features for each scorable collector record."""
    features = get_scorable_features(read_records(spark, input_dir))
    return features.select("record_id", "is_ddos", *FEATURES)


def unscored_flows(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the flows that can't be scored because they have no record with a positive duration."""
    return find_flows_without_duration(read_records(spark, input_dir))
