"""Supervised models, trained with Spark ML on all labelled rows."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    coalesce,
    col,
    exp,
    greatest,
    lit,
    log1p,
    when,
)

from floodgauge.functions.detector import WEIGHTS
from floodgauge.functions.text import normalised_attack_subcategory
from floodgauge.plans.detector.scoring import with_scores
from floodgauge.plans.flows.rates import get_scorable_features
from floodgauge.schema import FEATURES, MEASURES
from floodgauge.sources.captures import SCORING_COLUMNS, materialize_captures
from floodgauge.sources.collector import read_attacks, read_records
from floodgauge.sources.workspace import (
    cached,
    resolve_job_folder,
    create_local_dataframe,
)

# Addresses are excluded from the features so that the models generalise to other victims.
DDOS_FEATURES = (*FEATURES, "is_tcp", "destination_port")
ATTACK_KIND_FEATURES = (*MEASURES, "rate", "is_tcp", "destination_port")
ATTACK_KINDS = ("TCP", "UDP", "HTTP")

# Hold out one in every N source ports, so that no flow spans both the training and test sets.
HOLDOUT_PORT_MODULUS = 5

# On this traffic one tree is about as accurate as a random forest, at a fraction of the cost.
_TREE_PARAMS = {"maxDepth": 7, "maxBins": 64, "minInstancesPerNode": 5, "seed": 0}


def _with_is_tcp(df: DataFrame) -> DataFrame:
    return df.withColumn("is_tcp", (col("protocol") == "tcp").cast("double"))


def train_tree(
    df: DataFrame, feature_cols: Sequence[str], label: Column, least_labels: int = 1
) -> PipelineModel | None:
    """Train a class-balanced decision tree. Return None with fewer than `least_labels` classes."""
    examples = _with_is_tcp(df).select(*feature_cols, label.cast("int").alias("label"))
    with cached(examples) as train_df:
        class_counts = dict(train_df.groupBy("label").count().collect())
        if len(class_counts) < least_labels:
            return None
        max_count = max(class_counts.values())
        weights = [
            when(col("label") == class_id, max_count / count)
            for class_id, count in class_counts.items()
        ]
        stages = [
            VectorAssembler(inputCols=list(feature_cols), outputCol="features"),
            DecisionTreeClassifier(weightCol="weight", **_TREE_PARAMS),
        ]
        return Pipeline(stages=stages).fit(
            train_df.withColumn("weight", coalesce(*weights))
        )


def classify_records(features: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add the DDoS `probability` and `flagged` columns. Return no rows if `model` is None."""
    if model is None:
        scored = features.filter(lit(False)).withColumn("probability", lit(0.0))
    else:
        predictions = model.transform(_with_is_tcp(features))
        probability = vector_to_array(col("probability"))[1].alias("probability")
        scored = predictions.select(*features.columns, probability)
    return scored.withColumn("flagged", col("probability") > 0.5)


def predict_attack_kinds(attacks: DataFrame) -> DataFrame:
    """Train a classifier and return the actual and predicted attack kind of held-out records."""
    kinds = lit(list(ATTACK_KINDS))
    labelled = attacks.withColumn("actual_kind", normalised_attack_subcategory())
    labelled = labelled.filter(col("actual_kind").isin(*ATTACK_KINDS))
    is_held_out = col("source_port") % HOLDOUT_PORT_MODULUS == 0
    label = array_position(kinds, col("actual_kind")) - 1
    model = train_tree(labelled.filter(~is_held_out), ATTACK_KIND_FEATURES, label)
    if model is None:
        predictions = labelled.filter(lit(False)).withColumn("prediction", lit(0))
    else:
        predictions = model.transform(_with_is_tcp(labelled.filter(is_held_out)))
    predicted_kind = kinds[col("prediction").cast("int")].alias("predicted_kind")
    return predictions.select("record_id", "actual_kind", predicted_kind)


def fit_weight_coefficients(scored: DataFrame) -> DataFrame:
    """Fit a logistic regression of `is_ddos` on the eight weights and report its mean log loss."""
    label = col("is_ddos").cast("double").alias("label")
    rows = []
    with cached(scored.select(*WEIGHTS, label)) as train_df:
        if train_df.select("label").distinct().count() == 2:
            assembler = VectorAssembler(inputCols=list(WEIGHTS), outputCol="features")
            model = LogisticRegression(maxIter=200, tol=1e-7).fit(
                assembler.transform(train_df)
            )
            coefs = dict(
                zip(WEIGHTS, model.coefficients.toArray().tolist(), strict=True)
            )
            log_odds = sum(
                (coef * col(name) for name, coef in coefs.items()), model.intercept
            )
            neg_margin = log_odds * (1 - 2 * col("label"))
            # Numerically stable form of ln(1 + e^neg_margin) that avoids overflow.
            loss = greatest(neg_margin, lit(0.0)) + log1p(exp(-F.abs(neg_margin)))
            log_loss = train_df.agg(avg(loss)).first()[0]
            terms = {"intercept": model.intercept} | coefs
            rows = [
                (term, coefficient, log_loss) for term, coefficient in terms.items()
            ]
    schema = "term string, coefficient double, log_loss double"
    return create_local_dataframe(scored.sparkSession, rows, schema)


def learned_detector_weights(spark: SparkSession, input_dir: str) -> DataFrame:
    """Learn a coefficient for each of the detector's eight weights."""
    return fit_weight_coefficients(with_scores(read_records(spark, input_dir)))


def learned_record_classifier(
    spark: SparkSession, input_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Train a DDoS classifier on the collector's records, save it, and apply it to the captures.

    If the model folder already contains a model, it is reused and training is skipped.
    """
    model_path = resolve_job_folder(spark, "record_classifier", model_dir) / "model"
    if not model_path.exists():
        train_df = get_scorable_features(read_records(spark, input_dir))
        if trained_model := train_tree(
            train_df, DDOS_FEATURES, col("is_ddos"), least_labels=2
        ):
            with model_path.staging() as staging_dir:
                trained_model.save(str(staging_dir))
    model = PipelineModel.load(str(model_path)) if model_path.exists() else None
    features = get_scorable_features(
        materialize_captures(spark, input_dir, ["line_id", *SCORING_COLUMNS])
    )
    return classify_records(features, model).select(
        "line_id", "is_ddos", "probability", "flagged"
    )


def attack_kind_classifier(spark: SparkSession, input_dir: str) -> DataFrame:
    """Train a classifier for TCP, UDP and HTTP floods, and apply it to held-out records."""
    return predict_attack_kinds(read_attacks(spark, input_dir))
