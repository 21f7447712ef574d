"""Score and classify labelled records, and evaluate the predictions."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, when

from floodgauge.functions.confusion import (
    CONFUSION_CELLS,
    confusion_counts,
    classification_metrics,
)
from floodgauge.functions.detector import FIXED_DETECTOR, WEIGHTS, Detector, mean_of
from floodgauge.functions.text import normalised_attack_subcategory
from floodgauge.operators.hot_keys import Join
from floodgauge.operators.reshape import inline_rows
from floodgauge.plans.flows.rates import get_scorable_features, with_features
from floodgauge.sources.captures import materialize_captures
from floodgauge.sources.collector import read_records
from floodgauge.sources.parameters import load_detector
from floodgauge.sources.workspace import materialize_summary


def with_scores(records: DataFrame, detector: Detector = FIXED_DETECTOR) -> DataFrame:
    """Return the scorable records with their features, the eight weights, `score` and `flagged`."""
    return (
        get_scorable_features(records)
        .withColumns(detector.weights())
        .withColumn("score", mean_of([col(weight) for weight in WEIGHTS]))
        .withColumn("flagged", detector.flags(col("score")))
    )


def with_verdicts(
    records: DataFrame,
    detector: Detector = FIXED_DETECTOR,
    join: Join | None = None,
    **flow_aggs: Column,
) -> DataFrame:
    """Return all records with a `flagged` column, which is null for unscorable records."""
    flagged = when(col("is_scorable"), detector.flags(detector.score()))
    return with_features(records, join, **flow_aggs).withColumn("flagged", flagged)


def confusion_matrix(
    records: DataFrame, detector: Detector = FIXED_DETECTOR, join: Join | None = None
) -> DataFrame:
    """Return one row of `tp`, `fp`, `fn`, `tn` and `unscored`, which sum to the record count."""
    unscored = count_if(isnull("flagged")).alias("unscored")
    return with_verdicts(records, detector, join).agg(
        *confusion_counts(col("flagged")), unscored
    )


def format_matrix(matrix: Row) -> str:
    """Format a confusion matrix as a text table, with predictions as rows and labels as columns."""
    table = [
        ("", "Actually positive", "Actually negative"),
        ("Predicted positive", matrix.tp, matrix.fp),
        ("Predicted negative", matrix.fn, matrix.tn),
    ]
    return "\n".join("| {:<18} | {:<17} | {:<17} |".format(*cells) for cells in table)


def compute_metrics_by_slice(scored: DataFrame) -> DataFrame:
    """Compute the confusion matrix and metrics overall, per protocol and per attack subcategory."""
    base_counts = scored.groupBy("protocol", "subcategory").agg(
        *confusion_counts(col("flagged"))
    )
    slices = [
        {"slice_by": "all", "item": "all"},
        {"slice_by": "protocol", "item": col("protocol")},
        {"slice_by": "subcategory", "item": normalised_attack_subcategory()},
    ]
    return (
        base_counts.select(inline_rows(slices), *CONFUSION_CELLS)
        .groupBy("slice_by", "item")
        .agg(*(F.sum(cell).alias(cell) for cell in CONFUSION_CELLS))
        .withColumns(classification_metrics())
    )


def load_scored_records(
    spark: SparkSession, input_dir: str, parameters_dir: str | None
) -> DataFrame:
    """Read and score collector records with the saved detector, defaulting to the fixed one."""
    return with_scores(
        read_records(spark, input_dir), load_detector(spark, parameters_dir)
    )


def record_scores(
    spark: SparkSession, input_dir: str, parameters_dir: str | None = None
) -> DataFrame:
    """Score the collector records, returning each detector weight and the prediction."""
    scored = load_scored_records(spark, input_dir, parameters_dir)
    return scored.select("record_id", "is_ddos", *WEIGHTS, "score", "flagged")


def detector_evaluation(
    spark: SparkSession,
    input_dir: str,
    parameters_dir: str | None = None,
    cutoff: float = FIXED_DETECTOR.cutoff,
    inclusive: bool = False,
) -> DataFrame:
    """Print and return the detector's confusion matrix on the capture files."""
    detector = replace(
        load_detector(spark, parameters_dir), cutoff=cutoff, inclusive=inclusive
    )
    matrix = materialize_summary(
        confusion_matrix(materialize_captures(spark, input_dir), detector)
    )
    print(format_matrix(matrix.first()))
    return matrix


def detector_quality(
    spark: SparkSession, input_dir: str, parameters_dir: str | None = None
) -> DataFrame:
    """Compute the detector's precision, recall and specificity, overall and per slice."""
    return compute_metrics_by_slice(
        load_scored_records(spark, input_dir, parameters_dir)
    )
