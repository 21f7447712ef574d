"""Fit the detector's parameters on labelled records and evaluate them on held-out data."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    format_string,
    isnotnull,
    lit,
    pmod,
    when,
)

from floodgauge.functions.arithmetic import sum_as_double
from floodgauge.functions.confusion import confusion_counts
from floodgauge.functions.detector import WEIGHTS, Detector, score_by_detector_index
from floodgauge.operators.ordering import top_n_per_group
from floodgauge.operators.reshape import inline_rows, union_all, add_missing_groups
from floodgauge.plans.detector.scoring import confusion_matrix, with_scores
from floodgauge.plans.distributions.fits import fit_flow_gaussians, fit_record_gaussians
from floodgauge.plans.flows.rates import aggregate_flows, get_scorable_features
from floodgauge.sources.captures import SCORING_COLUMNS, materialize_captures
from floodgauge.sources.collector import read_records
from floodgauge.sources.parameters import load_detector
from floodgauge.sources.versioned import publish
from floodgauge.sources.workspace import resolve_job_folder, materialize_summary

WATCHED_HOSTS = 4
FOLDS = 5


def _find_top_targets(attacks: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the top destination port by attack record count and the top hosts by attack bytes."""
    candidates = [
        {"port": col("destination_port"), "address": None, "amount": 1},
        {"port": None, "address": col("destination_address"), "amount": col("bytes")},
    ]
    totals = attacks.select(*group_cols, inline_rows(candidates)).groupBy(
        *group_cols, "port", "address"
    )
    totals = totals.agg(
        sum_as_double(col("amount")).alias("amount"), isnotnull("port").alias("is_port")
    )
    sort_order = [desc("amount"), "port", "address"]
    ranked = top_n_per_group(
        totals, [*group_cols, "is_port"], sort_order, WATCHED_HOSTS
    )
    is_port = col("is_port")
    param_name = when(is_port, "port").otherwise(format_string("address_%d", "place"))
    param_value = coalesce(col("port").cast("string"), "address")
    top_targets = ranked.filter(~is_port | (col("place") == 1))
    return top_targets.select(
        *group_cols, param_name.alias("parameter_name"), param_value.alias("chosen")
    )


def _fit_profiles(
    attacks: DataFrame, attack_flows: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Fit Gaussians to record variables (outliers excluded) and flow rates (outliers included)."""
    columns = [*group_cols, col("variable").alias("parameter_name"), "mean", "stddev"]
    record_fits = (
        fit_record_gaussians(attacks, group_cols)
        .filter(col("kept") > 0)
        .select(columns)
    )
    return record_fits.unionByName(
        fit_flow_gaussians(attack_flows, group_cols).select(columns)
    )


@contextmanager
def _persist_scoring_columns(records: DataFrame) -> Iterator[DataFrame]:
    """Persist the columns needed for fitting and scoring so that all passes reuse them.

    The data grows with the input, so unlike `cached`, this stores it only on executor disks.
    """
    persisted = records.select(*SCORING_COLUMNS).persist(StorageLevel.DISK_ONLY)
    try:
        yield persisted
    finally:
        persisted.unpersist()


def fit_parameters(
    records: DataFrame,
    group_cols: Sequence[str] = (),
    assign_training_sets: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Return one row per parameter that has data: `parameter_name`, `chosen`, `mean`, `stddev`.

    To fit several training sets in the same passes, `assign_training_sets` expands each record or
    flow to one row per set that it belongs to, identified by `group_cols`.
    """
    # Match the projection in `_persist_scoring_columns` so Spark reuses any persisted data.
    records = records.select(*SCORING_COLUMNS)
    attacks = assign_training_sets(records.filter("is_ddos"))
    attack_flows = assign_training_sets(aggregate_flows(records).filter("is_ddos"))
    profiles = _fit_profiles(attacks, attack_flows, group_cols)
    return _find_top_targets(attacks, group_cols).unionByName(
        profiles, allowMissingColumns=True
    )


def _assign_fold(folds: int) -> Column:
    """Assign folds by source port so that no flow is split across folds."""
    return pmod("source_port", lit(folds)).cast("int")


def cross_validate(records: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Return each fold's confusion matrix, using a detector fitted on all other folds."""

    def assign_training_sets(df: DataFrame) -> DataFrame:
        exploded = df.withColumn("fold", explode(lit(list(range(folds)))))
        return exploded.filter(col("fold") != _assign_fold(folds))

    parameters = fit_parameters(records, ["fold"], assign_training_sets).collect()
    detectors = [
        Detector.from_parameters(row for row in parameters if row.fold == fold)
        for fold in range(folds)
    ]
    matrices = (
        get_scorable_features(records)
        .withColumn("fold", _assign_fold(folds))
        .withColumn(
            "flagged",
            detectors[0].flags(score_by_detector_index(detectors, col("fold"))),
        )
        .groupBy("fold")
        .agg(*confusion_counts(col("flagged")))
    )
    return add_missing_groups(matrices, "fold", range(folds)).fillna(0)


def detector_fit(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Derive the watched port, the watched hosts and six Gaussians from the collector records.

    The parameters are saved to the output directory, from which batch and live scoring load them.
    """
    return publish(
        fit_parameters(read_records(spark, input_dir)), "detector_fit", output_dir
    )


def fit_and_save(spark: SparkSession, input_dir: str) -> str:
    """Run `detector_fit` with a new output directory and return its path."""
    parameters_dir = str(resolve_job_folder(spark, "detector_fit"))
    detector_fit(spark, input_dir, parameters_dir)
    return parameters_dir


def fitted_record_scores(
    spark: SparkSession, input_dir: str, parameters_dir: str | None = None
) -> DataFrame:
    """Score the capture records with saved parameters, returning each weight and the prediction.

    If `parameters_dir` is omitted, first fit the parameters on `input_dir`'s collector records.
    """
    detector = load_detector(spark, parameters_dir or fit_and_save(spark, input_dir))
    scored = with_scores(
        materialize_captures(spark, input_dir, ["line_id", *SCORING_COLUMNS]), detector
    )
    return scored.select("line_id", "is_ddos", *WEIGHTS, "score", "flagged")


def detector_holdout_evaluation(
    spark: SparkSession, input_dir: str, parameters_dir: str | None = None
) -> DataFrame:
    """Fit the detector on collector records and evaluate it on those and the held-out captures."""
    with _persist_scoring_columns(read_records(spark, input_dir)) as training:
        detector = load_detector(
            spark, parameters_dir or fit_and_save(spark, input_dir)
        )
        datasets = {
            "training": training,
            "holdout": materialize_captures(spark, input_dir),
        }
        matrices = union_all(
            confusion_matrix(records, detector).select(lit(name).alias("data_set"), "*")
            for name, records in datasets.items()
        )
        return materialize_summary(matrices)


def detector_cross_validation(
    spark: SparkSession, input_dir: str, folds: int = FOLDS
) -> DataFrame:
    """Run k-fold cross-validation of the detector, grouped by flow (five folds by default)."""
    with _persist_scoring_columns(read_records(spark, input_dir)) as records:
        return materialize_summary(cross_validate(records, folds))
