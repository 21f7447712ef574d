"""Detect flows with conflicting record labels, since the analyses assign one label per flow."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, isnull, lag, when

from floodgauge.operators.ordering import WHOLE_GROUP, range_bucket_hot_groups
from floodgauge.schema import FLOW_KEY
from floodgauge.sources.collector import read_records

_SORT_COLUMNS = ("start_time", "record_id")


def _summarise_runs(records: DataFrame) -> DataFrame:
    """Compute class counts, start time, first label and label changes per flow and range bucket."""
    previous_label = lag("is_ddos").over(
        Window.partitionBy(*FLOW_KEY, "run").orderBy(*_SORT_COLUMNS)
    )
    label_changed = col("is_ddos") != col("previous")
    return (
        range_bucket_hot_groups(
            records.select(*FLOW_KEY, *_SORT_COLUMNS, "is_ddos"),
            FLOW_KEY,
            _SORT_COLUMNS,
        )
        .withColumn("previous", previous_label)
        .groupBy(*FLOW_KEY, "run")
        .agg(
            count_if("is_ddos").alias("ddos_records"),
            count_if(~col("is_ddos")).alias("legit_records"),
            count_if(label_changed).alias("changes"),
            F.min(when(label_changed, col("start_time"))).alias("first_change"),
            F.min("start_time").alias("opens_at"),
            bool_or(isnull("previous") & col("is_ddos")).alias("opens_ddos"),
        )
    )


def find_label_conflicts(records: DataFrame) -> DataFrame:
    """Return flows containing both classes, with their label change count and first change time."""
    last_is_ddos = col("opens_ddos") != (col("changes") % 2 == 1)
    flow_window = Window.partitionBy(*FLOW_KEY).orderBy("run")
    changed_at_boundary = col("changed_at_border")
    first_change = when(changed_at_boundary, col("opens_at")).otherwise(
        col("first_change")
    )
    return (
        _summarise_runs(records)
        .filter((col("run") != WHOLE_GROUP) | (col("changes") > 0))
        .withColumn(
            "changed_at_border",
            col("opens_ddos") != lag(last_is_ddos).over(flow_window),
        )
        .groupBy(*FLOW_KEY)
        .agg(
            F.sum("ddos_records").alias("ddos_records"),
            F.sum("legit_records").alias("legit_records"),
            (F.sum("changes") + count_if(changed_at_boundary)).alias("label_changes"),
            F.min(first_change).alias("first_change"),
        )
        .filter(col("label_changes") > 0)
    )


def flow_label_conflicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """List flows that contain both DDoS and legitimate records."""
    return find_label_conflicts(read_records(spark, input_dir))
