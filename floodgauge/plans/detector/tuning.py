"""Detector tuning: cutoff sweep, ROC AUC, score calibration and weight selection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    floor,
    least,
    lit,
    rint,
    row_number,
)

from floodgauge.functions.confusion import (
    CONFUSION_CELLS,
    balanced_accuracy,
    balanced_accuracy_sort_key,
    confusion_counts,
)
from floodgauge.functions.detector import FIXED_DETECTOR, WEIGHTS, mean_of
from floodgauge.operators.ordering import running_sum
from floodgauge.operators.reshape import inline_rows, add_missing_groups
from floodgauge.operators.two_samples import areas_under_curve
from floodgauge.plans.detector.scoring import load_scored_records
from floodgauge.sources.workspace import cached, create_local_dataframe

CUTOFF_STEPS = 100
CALIBRATION_BINS = 10


def sweep_cutoffs(scored: DataFrame) -> DataFrame:
    """Compute the confusion matrix at each cutoff from 0 to 100 percent and mark the best one.

    Each record is counted once, at the lowest cutoff that no longer flags it. All matrices are
    derived from cumulative sums over those 101 counts.
    """
    score, is_ddos = col("score"), col("is_ddos")
    nearest_cutoff = rint(score * CUTOFF_STEPS).cast("int")
    min_unflagged_cutoff = nearest_cutoff + (
        score > nearest_cutoff / CUTOFF_STEPS
    ).cast("int")
    counts = scored.groupBy(min_unflagged_cutoff.alias("cutoff_percent")).agg(
        count_if(is_ddos).alias("ddos"),
        count_if(~is_ddos).alias("legit"),
        count_if(score == nearest_cutoff / CUTOFF_STEPS).alias("at_cutoff"),
    )
    cutoff_window = Window.orderBy("cutoff_percent")
    following_window = cutoff_window.rowsBetween(1, Window.unboundedFollowing)
    matrices = add_missing_groups(
        counts, "cutoff_percent", range(CUTOFF_STEPS + 1)
    ).select(
        "cutoff_percent",
        F.sum("ddos").over(following_window).alias("tp"),
        F.sum("legit").over(following_window).alias("fp"),
        running_sum("ddos", cutoff_window).alias("fn"),
        running_sum("legit", cutoff_window).alias("tn"),
        "at_cutoff",
    )
    rank = row_number().over(
        Window.orderBy(balanced_accuracy_sort_key().desc(), "cutoff_percent")
    )
    accuracy = balanced_accuracy()
    return matrices.fillna(0).withColumns(
        {"balanced_accuracy": accuracy, "is_best": (rank == 1) & accuracy.isNotNull()}
    )


def compute_calibration_curve(scored: DataFrame) -> DataFrame:
    """Compute the mean score and observed DDoS fraction in each of ten equal-width score bins."""
    score = col("score")
    label = col("is_ddos").cast("double")
    score_bin = least(floor(score * CALIBRATION_BINS), lit(CALIBRATION_BINS - 1))
    return scored.groupBy(score_bin.cast("int").alias("bin")).agg(
        count("*").alias("records"),
        count_if("is_ddos").alias("ddos_records"),
        avg(score).alias("mean_score"),
        avg(label).alias("ddos_share"),
        avg(F.pow(score - label, 2)).alias("squared_error"),
    )


def _find_best_removal(
    weights: DataFrame, remaining: Sequence[str], candidates: Sequence[str | None]
) -> Row:
    """Return the candidate whose removal maximises balanced accuracy, with the resulting matrix."""
    trials = []
    for removed in candidates:
        flagged = FIXED_DETECTOR.flags(
            mean_of([col(name) for name in remaining if name != removed])
        )
        matrix = dict(zip(CONFUSION_CELLS, confusion_counts(flagged), strict=True))
        trials.append({"removed": lit(removed).cast("string"), **matrix})
    return (
        weights.agg(inline_rows(trials))
        .orderBy(balanced_accuracy_sort_key().desc(), "removed")
        .first()
    )


def run_backward_elimination(scored: DataFrame) -> DataFrame:
    """Iteratively remove the least useful weight, evaluating each step's candidates in one pass."""
    remaining, steps = list(WEIGHTS), []
    with cached(scored.select("is_ddos", *WEIGHTS)) as weights:
        baseline = _find_best_removal(weights, remaining, [None])
        if baseline.tp + baseline.fn and baseline.fp + baseline.tn:
            steps.append(baseline)
            while len(remaining) > 1:
                steps.append(_find_best_removal(weights, remaining, remaining))
                remaining.remove(steps[-1].removed)
    schema = "round_no int, removed string, tp bigint, fp bigint, fn bigint, tn bigint"
    rows = [(round_no, *step) for round_no, step in enumerate(steps)]
    results = create_local_dataframe(scored.sparkSession, rows, schema)
    return results.withColumn("balanced_accuracy", balanced_accuracy())


def cutoff_sweep(
    spark: SparkSession, input_dir: str, parameters_dir: str | None = None
) -> DataFrame:
    """Compute the confusion matrix at each cutoff from 0 to 1 and mark the best one."""
    return sweep_cutoffs(load_scored_records(spark, input_dir, parameters_dir))


def detector_roc_auc(
    spark: SparkSession, input_dir: str, parameters_dir: str | None = None
) -> DataFrame:
    """Compute the exact ROC AUC of the score and of each individual weight."""
    auc_scores = areas_under_curve(
        load_scored_records(spark, input_dir, parameters_dir), ["score", *WEIGHTS]
    )
    return auc_scores.withColumnRenamed("variable", "predictor")


def score_calibration(
    spark: SparkSession, input_dir: str, parameters_dir: str | None = None
) -> DataFrame:
    """Check how well the score is calibrated as an attack probability."""
    return compute_calibration_curve(
        load_scored_records(spark, input_dir, parameters_dir)
    )


def detector_weight_selection(
    spark: SparkSession, input_dir: str, parameters_dir: str | None = None
) -> DataFrame:
    """Evaluate the contribution of each of the eight weights using backward elimination."""
    return run_backward_elimination(
        load_scored_records(spark, input_dir, parameters_dir)
    )
