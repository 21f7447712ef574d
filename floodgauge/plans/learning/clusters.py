"""Cluster flows into behaviour profiles with k-means on their log-scaled rates and duration.

K-means needs dozens of passes, so the flows are first aggregated into a much smaller set of
weighted cells on a fine grid. The result is validated against the individual flows, and k-means
is rerun on those only if the grid is too coarse.
"""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    floor,
    lit,
)

from floodgauge.functions.arithmetic import log_scale
from floodgauge.plans.flows.rates import aggregate_flows
from floodgauge.schema import FLOW_KEY, FLOW_VARIABLES
from floodgauge.sources.collector import read_records
from floodgauge.sources.workspace import stored

NUM_CLUSTERS = 5
CLUSTER_FEATURES = (*FLOW_VARIABLES, "total_duration")

_CELL_SIZE = 0.125
_NUM_INITS = 3
_MIN_CONVERGED_FRACTION = 0.99

Centres = Sequence[Sequence[float]]


def _fit_centres(
    points: DataFrame, cell_key: Sequence[Column], kmeans: KMeans
) -> Centres:
    """Return the lowest-cost centres across several initialisations, in ascending order."""
    grouped = points.groupBy(
        *(value.alias(f"cell_{i}") for i, value in enumerate(cell_key))
    )
    means = grouped.agg(
        count("*").alias("weight"),
        *(avg(name).alias(name) for name in CLUSTER_FEATURES),
    )
    cells = stored(means.select("weight", *CLUSTER_FEATURES))
    first_cells = cells.select(*CLUSTER_FEATURES).take(kmeans.getK() + 1)
    if len(first_cells) <= kmeans.getK():
        return sorted(first_cells)
    train_df = VectorAssembler(
        inputCols=list(CLUSTER_FEATURES), outputCol="features"
    ).transform(cells)
    models = [kmeans.fit(train_df, {kmeans.seed: seed}) for seed in range(_NUM_INITS)]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(centre.tolist() for centre in best_model.clusterCenters())


def _nearest_centre(centres: Centres) -> Column:
    distances = array(
        *(
            sum(
                F.pow(col(name) - value, 2)
                for name, value in zip(CLUSTER_FEATURES, centre, strict=True)
            )
            for centre in centres
        )
    )
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _has_converged(points: DataFrame, centres: Centres, clusters: int) -> bool:
    """Check that no cluster is empty and nearly all points are nearest to their cluster's mean."""
    assigned = points.withColumn("cluster_id", _nearest_centre(centres))
    means = sorted(assigned.groupBy("cluster_id").avg(*CLUSTER_FEATURES).collect())
    if len(means) < clusters:
        return False
    is_unchanged = _nearest_centre([mean[1:] for mean in means]) == col("cluster_id")
    return (
        assigned.agg(avg(is_unchanged.cast("double"))).first()[0]
        >= _MIN_CONVERGED_FRACTION
    )


def cluster_flows(flows: DataFrame, clusters: int = NUM_CLUSTERS) -> DataFrame:
    """Assign each flow a `cluster_id`. Clusters are numbered by ascending packet rate."""
    log_features = [log_scale(col(name)).alias(name) for name in CLUSTER_FEATURES]
    points = stored(flows.select(*FLOW_KEY, "is_ddos", *log_features))
    if points.isEmpty():
        return points.select(*FLOW_KEY, "is_ddos", lit(0).alias("cluster_id"))
    kmeans = KMeans(k=clusters, weightCol="weight", maxIter=50, tol=_CELL_SIZE / 10)
    centres = _fit_centres(
        points, [floor(col(name) / _CELL_SIZE) for name in CLUSTER_FEATURES], kmeans
    )
    if not _has_converged(points, centres, clusters):
        fallback_kmeans = kmeans.setParams(tol=0.0, initSteps=clusters)
        centres = _fit_centres(
            points, [col(name) for name in CLUSTER_FEATURES], fallback_kmeans
        )
    return points.select(
        *FLOW_KEY, "is_ddos", _nearest_centre(centres).alias("cluster_id")
    )


def flow_clusters(
    spark: SparkSession, input_dir: str, clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Cluster the collector's flows into behaviour profiles (five by default), ignoring labels."""
    return cluster_flows(aggregate_flows(read_records(spark, input_dir)), clusters)
