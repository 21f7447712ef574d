"""Run all eight analyses, decoding the captures only once."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat_ws,
    count_if,
    inline,
    isnull,
    lit,
    when,
    xxhash64,
)

from floodgauge.functions.confusion import CONFUSION_CELLS, confusion_counts
from floodgauge.functions.features import has_positive_duration
from floodgauge.operators.reshape import inline_rows, union_all
from floodgauge.plans.detector.scoring import confusion_matrix, with_verdicts
from floodgauge.plans.distributions.fits import (
    SERIES_KEY,
    fit_flows,
    fit_records,
    flow_rate_fits,
    with_class_names,
)
from floodgauge.plans.flows.rates import aggregate_flows
from floodgauge.plans.traffic.hosts import most_attacked_hosts
from floodgauge.plans.traffic.services import get_top_services, rank_services
from floodgauge.plans.traffic.shares import (
    compute_attack_period,
    compute_class_shares,
    compute_protocol_shares,
    aggregate_traffic_stats,
)
from floodgauge.schema import FLOW_VARIABLES
from floodgauge.sources.captures import SCORING_COLUMNS, materialize_captures
from floodgauge.sources.catalog import read_catalog
from floodgauge.sources.workspace import materialize_summary

STUDY_COLUMNS = (*SCORING_COLUMNS, "start_time")


class Analysis(NamedTuple):
    """A query plan over labelled records, and the key columns that identify its result rows."""

    plan: Callable[[DataFrame], DataFrame]
    key: Sequence[str] = ()


def build_analyses(catalog: DataFrame) -> dict[str, Analysis]:
    """Return the eight analyses, keyed by the names of their standalone jobs."""
    return {
        "traffic_share_report": Analysis(
            lambda df: compute_class_shares(aggregate_traffic_stats(df)),
            ["traffic_type"],
        ),
        "attack_protocol_report": Analysis(
            lambda df: compute_protocol_shares(aggregate_traffic_stats(df)),
            ["protocol"],
        ),
        "attacked_services_report": Analysis(
            lambda df: get_top_services(rank_services(df, catalog)), ["place"]
        ),
        "attacked_hosts_report": Analysis(most_attacked_hosts, ["destination_address"]),
        "flow_rate_distributions": Analysis(
            lambda df: fit_flows(aggregate_flows(df)), SERIES_KEY
        ),
        "attack_time_span": Analysis(
            lambda df: compute_attack_period(aggregate_traffic_stats(df))
        ),
        "record_distributions": Analysis(fit_records, SERIES_KEY),
        "detector_evaluation": Analysis(confusion_matrix),
    }


def unpivot_metrics(df: DataFrame, key_cols: Sequence[str] = ()) -> Column:
    """Return a generator column that unpivots numeric non-key columns to `measure` and `figure`."""
    return inline_rows(
        {"measure": name, "figure": col(name).cast("double")}
        for name, dtype in df.dtypes
        if dtype in ("int", "bigint", "double") and name not in key_cols
    )


def _compute_matrix_and_flow_fits(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compute the confusion matrix and flow rate fits, sharing one shuffle for the flow totals.

    The fits use one representative record per flow.
    """
    classified = with_verdicts(
        records.withColumn("record", xxhash64("file_name", "line_id")),
        flow_is_ddos=bool_or(col("is_ddos") & has_positive_duration()),
        deputy=F.min("record"),
    )
    is_representative = col("is_scorable") & (col("record") == col("deputy"))
    per_class = materialize_summary(
        classified.withColumns(
            {name: when(is_representative, col(name)) for name in FLOW_VARIABLES}
        )
        .groupBy("flow_is_ddos")
        .agg(
            *confusion_counts(col("flagged")),
            count_if(isnull("flagged")).alias("unscored"),
            flow_rate_fits().alias("fits"),
        )
    )
    cell_totals = (
        coalesce(F.sum(cell), lit(0)).alias(cell)
        for cell in (*CONFUSION_CELLS, "unscored")
    )
    fits = per_class.select(col("flow_is_ddos").alias("is_ddos"), inline("fits"))
    return per_class.agg(*cell_totals), with_class_names(fits.filter(col("flows") > 0))


def _run_shared_pass_analyses(records: DataFrame) -> dict[str, DataFrame]:
    traffic_stats, (matrix, flow_fits) = materialize_summary(
        aggregate_traffic_stats(records)
    ), _compute_matrix_and_flow_fits(records)
    return {
        "traffic_share_report": compute_class_shares(traffic_stats),
        "attack_protocol_report": compute_protocol_shares(traffic_stats),
        "attack_time_span": compute_attack_period(traffic_stats),
        "flow_rate_distributions": flow_fits,
        "detector_evaluation": matrix,
    }


def compute_all_metrics(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return all metrics in long format. Five of the eight analyses share two passes."""
    shared_results = _run_shared_pass_analyses(records)
    metric_dfs = []
    for name, (plan, key_cols) in build_analyses(catalog).items():
        result = shared_results[name] if name in shared_results else plan(records)
        item = concat_ws("/", *key_cols) if key_cols else lit("all")
        id_cols = lit(name).alias("analysis"), item.alias("item")
        metric_dfs.append(result.select(*id_cols, unpivot_metrics(result, key_cols)))
    return union_all(metric_dfs)


def full_study_run(spark: SparkSession, input_dir: str) -> DataFrame:
    """Decode the captures once, run all eight analyses and return their combined metrics."""
    records = materialize_captures(
        spark, input_dir, (*STUDY_COLUMNS, "file_name", "line_id")
    )
    return compute_all_metrics(records, read_catalog(spark, input_dir))
