"""Export and import the five summary files that feed the dashboard."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, when

from floodgauge.functions.arithmetic import percent
from floodgauge.operators.reshape import union_all
from floodgauge.plans.distributions.fits import SERIES_KEY, fit_features
from floodgauge.plans.study.analyses import unpivot_metrics
from floodgauge.plans.traffic.hosts import most_attacked_hosts
from floodgauge.plans.traffic.services import (
    get_top_services,
    rank_services,
    with_display_names,
)
from floodgauge.plans.traffic.shares import (
    compute_class_shares,
    compute_protocol_shares,
    aggregate_traffic_stats,
)
from floodgauge.sources.captures import materialize_captures
from floodgauge.sources.catalog import read_catalog
from floodgauge.sources.files import Location
from floodgauge.sources.summaries import (
    SUMMARY_SCHEMAS,
    read_summary,
    require_replaceable,
    summary_file,
    write_summary,
)
from floodgauge.sources.workspace import resolve_job_folder, materialize_summary


def build_summaries(records: DataFrame, catalog: DataFrame) -> dict[str, DataFrame]:
    """Build a DataFrame for each summary, with columns in the order of its schema."""
    services = with_display_names(get_top_services(rank_services(records, catalog)))
    traffic_stats = materialize_summary(aggregate_traffic_stats(records))
    return {
        "traffic": compute_class_shares(traffic_stats).select(
            "traffic_type", "records"
        ),
        "protocols": compute_protocol_shares(traffic_stats).select(
            "protocol", "records"
        ),
        "services": services.select("service", "records", "description"),
        "ips": most_attacked_hosts(records).select(
            "destination_address", "total_kb", "ddos_kb"
        ),
        "gaussians": fit_features(records).select(
            concat_ws(" ", *SERIES_KEY), "mean", "stddev"
        ),
    }


def _description(df: DataFrame) -> Column:
    return (
        col("description") if "description" in df.columns else lit(None).cast("string")
    )


def sum_items(summary: DataFrame) -> DataFrame:
    """Sum a summary's metrics per item. Conflicting descriptions are replaced with `*`."""
    item_col, *value_cols = summary.columns
    sums = [
        F.sum(col(name).cast("double")).alias(name)
        for name in value_cols
        if name != "description"
    ]
    min_description = F.min(_description(summary))
    max_description = F.max(_description(summary))
    description = when(min_description != max_description, "*").otherwise(
        min_description
    )
    return summary.groupBy(item_col).agg(*sums, description.alias("description"))


def unpivot_summary(name: str, summary: DataFrame) -> DataFrame:
    """Unpivot a summary's metrics to long format, adding each count's percentage of the total."""
    percent_of_total = lit(None).cast("double")
    if "count" in summary.columns:
        percent_of_total = percent(
            "figure", summary.agg(F.sum(col("count").cast("double"))).scalar()
        )
    metrics = summary.select(
        lit(name).alias("summary"),
        col(summary.columns[0]).alias("item"),
        unpivot_metrics(summary),
        _description(summary).alias("description"),
    )
    return metrics.withColumn("percent_of_total", percent_of_total)


def dashboard_export(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the dashboard's five summary files from the captures, then read back and return them.

    Files from an earlier run are overwritten, but files this job did not write never are.
    """
    folder = resolve_job_folder(spark, "dashboard", output_dir)
    for name in SUMMARY_SCHEMAS:
        require_replaceable(folder, name)
    summaries = build_summaries(
        materialize_captures(spark, input_dir), read_catalog(spark, input_dir)
    )
    for name, summary in summaries.items():
        write_summary(summary, folder, name)
    return union_all(
        unpivot_summary(name, read_summary(folder, name)) for name in summaries
    )


def dashboard_import(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the dashboard metrics from whichever summary files exist in the input folder."""
    folder = Location(spark, input_dir)
    available = [
        name for name in SUMMARY_SCHEMAS if summary_file(folder, name).exists()
    ]
    if not available:
        raise FileNotFoundError(f"no summary files in {folder}")
    return union_all(
        unpivot_summary(name, sum_items(read_summary(folder, name)))
        for name in available
    )
