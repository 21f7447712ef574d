"""Test the trained models for holdout accuracy, optimality and insufficient training data."""

from statistics import fmean

import numpy as np
import pytest

from floodgauge.functions.detector import WEIGHTS
from floodgauge.plans import learning
from floodgauge.plans.learning.clusters import CLUSTER_FEATURES
from floodgauge.plans.learning.mixture import fit_rate_mixture
from floodgauge.sources.workspace import create_local_dataframe
from tests.support.brute_force import flow_of, group_by_key
from tests.support.building import line, make_record, write_tables
from tests.support.comparing import assert_same_rows, run_sql_as_dicts

parametrize_datasets = pytest.mark.parametrize(
    "input_dir", ["recorded", "awkward"], indirect=True
)


@pytest.fixture
def input_dir(request) -> str:
    return request.getfixturevalue(request.param)


def mean_recall(pairs) -> float:
    """Return the macro-averaged recall of (actual, predicted) class pairs."""
    classes = group_by_key(pairs, lambda pair: pair[0]).values()
    return fmean(
        fmean(actual == predicted for actual, predicted in rows) for rows in classes
    )


def log_loss(features, labels, coefficients) -> float:
    return np.logaddexp(0, (1 - 2 * labels) * (features @ coefficients)).mean()


def mean_log_density(values, components) -> float:
    log_probs = [
        np.log(w / (s * np.sqrt(2 * np.pi))) - ((values - m) / s) ** 2 / 2
        for w, m, s in components
    ]
    return np.logaddexp.reduce(log_probs).mean()


@parametrize_datasets
def test_learned_weights_match_log_loss_of_newtons_method(spark, input_dir):
    scored_rows = run_sql_as_dicts(input_dir, "record_scores")
    features = np.array([[1.0, *map(row.get, WEIGHTS)] for row in scored_rows])
    labels = np.array([float(row["is_ddos"]) for row in scored_rows])
    newton_coefs = np.zeros(features.shape[1])
    for _ in range(25):
        probabilities = 1 / (1 + np.exp(-features @ newton_coefs))
        hessian = (features.T * probabilities * (1 - probabilities)) @ features
        newton_coefs += np.linalg.lstsq(hessian, features.T @ (labels - probabilities))[
            0
        ]

    terms = {
        row.term: row
        for row in learning.learned_detector_weights(spark, input_dir).collect()
    }
    learned_coefs = np.array(
        [terms[term].coefficient for term in ("intercept", *WEIGHTS)]
    )
    loss = log_loss(features, labels, learned_coefs)
    assert [row.log_loss for row in terms.values()] == pytest.approx([loss] * 9)
    assert loss <= log_loss(features, labels, newton_coefs) + 0.001


def test_attack_kind_classifier_meets_recall_threshold_on_holdout(spark, recorded):
    predictions = learning.attack_kind_classifier(spark, recorded).collect()
    holdout_labels = [
        (row["record_id"], kind)
        for row in run_sql_as_dicts(recorded, "usable_records")
        if row["is_ddos"] and row["source_port"] % 5 == 0
        if (kind := (row["subcategory"] or "").strip().upper())
        in ("TCP", "UDP", "HTTP")
    ]
    assert_same_rows([row[:2] for row in predictions], holdout_labels)
    assert mean_recall([row[1:] for row in predictions]) >= 0.85


def test_classifier_predicts_only_classes_seen_in_training(spark, tmp_path):
    records = [
        make_record(source_port=1, subcategory=" http"),
        make_record(source_port=-5),
    ]
    predictions_df = learning.attack_kind_classifier(
        spark, write_tables(tmp_path, records=records)
    )
    assert_same_rows(predictions_df, [(2, "TCP", "HTTP")])


def test_anomaly_scores_are_finite_after_training_on_one_flow(spark, tmp_path):
    captures = [
        line(),
        line(source_port=2, bytes=-1),
        line(source_port=3, duration="1e-320"),
    ]
    data_dir = write_tables(tmp_path, captures, [make_record(attack=0)])
    flows = learning.flow_anomaly_scores(spark, data_dir).collect()
    scores = {row.source_port: row.anomaly_score for row in flows}
    assert 0 == scores[1024] < scores[2] < scores[3] < np.inf


def squared_distances(points, assignment):
    centroids = [
        points[assignment == cluster].mean(axis=0) for cluster in np.unique(assignment)
    ]
    return ((points[:, None] - np.array(centroids)) ** 2).sum(axis=2)


@parametrize_datasets
def test_clusters_converge_with_cost_near_best_kmeans_restart(spark, input_dir):
    cluster_rows = learning.flow_clusters(spark, input_dir).collect()
    cluster_by_flow = {row[:5]: row.cluster_id for row in cluster_rows}
    flows = run_sql_as_dicts(input_dir, "flow_rates")
    points = np.log1p(
        np.maximum([[row[name] for name in CLUSTER_FEATURES] for row in flows], 0)
    )
    assignment = np.array([cluster_by_flow[flow_of(row)] for row in flows])
    assert len(cluster_rows) == len(flows) and set(assignment) == set(range(5))
    distances = squared_distances(points, assignment)
    assert (distances.argmin(axis=1) == assignment).mean() >= 0.99

    costs = []
    for seed in range(20):
        initial_centroids = np.random.default_rng(seed).choice(points, 5, replace=False)
        trial_distances = ((points[:, None] - initial_centroids) ** 2).sum(axis=2)
        for _ in range(30):
            trial_distances = squared_distances(points, trial_distances.argmin(axis=1))
        costs.append(trial_distances.min(axis=1).sum())
    assert distances[np.arange(len(points)), assignment].sum() <= 1.3 * min(costs)


def test_five_nearly_equal_points_get_five_clusters(spark, tmp_path):
    records = [
        make_record(source_port=port, packets=100_000 + min(port, 4))
        for port in range(12)
    ]
    clusters_df = learning.flow_clusters(spark, write_tables(tmp_path, records=records))
    expected = [(port, min(port, 4)) for port in range(12)]
    assert_same_rows(clusters_df.select("source_port", "cluster_id"), expected)


@pytest.mark.parametrize(
    "truth",
    [
        [(0.5, 2.0, 0.5), (0.3, 6.0, 1.0), (0.2, 12.0, 0.8)],
        [(0.9, 5.0, 2.0), (0.08, 5.5, 0.05), (0.02, 40.0, 0.3)],
    ],
    ids=["apart", "spike and far tail"],
)
def test_fitted_mixture_reaches_log_likelihood_of_true_mixture(spark, truth):
    rng = np.random.default_rng(5)
    values = np.concatenate([rng.normal(m, s, int(w * 3000)) for w, m, s in truth])
    rates = [(rate,) for rate in [*np.exp(values).tolist(), 0.0, -3.0]]
    components = sorted(
        fit_rate_mixture(
            create_local_dataframe(spark, rates, "flow_byte_rate double")
        ).collect()
    )
    assert [row[:2] for row in components] == [(1, 3000), (2, 3000), (3, 3000)]
    assert [row.mean for row in components] == sorted(row.mean for row in components)
    assert sum(row.weight for row in components) == pytest.approx(1)
    assert min(row.stddev for row in components) >= 0.05
    log_likelihood = mean_log_density(values, [row[2:] for row in components])
    assert log_likelihood >= mean_log_density(values, truth) - 0.001


@pytest.mark.parametrize(
    ("sizes", "components"), [((900, 901, 901), 0), ((900, 901, 902), 3)]
)
def test_mixture_requires_three_distinct_legitimate_rates(
    spark, tmp_path, sizes, components
):
    records = [
        make_record(attack=0, source_port=port, bytes=size)
        for port, size in enumerate(sizes)
    ]
    data_dir = write_tables(tmp_path, records=[*records, make_record()])
    assert learning.legit_rate_mixture(spark, data_dir).count() == components


@pytest.mark.parametrize(
    "job",
    [
        learning.learned_detector_weights,
        learning.learned_record_classifier,
        learning.gaussian_bayes_detector,
        learning.flow_anomaly_scores,
    ],
)
def test_attack_only_training_data_returns_no_rows(spark, tmp_path, job):
    assert job(spark, write_tables(tmp_path, [line()], [make_record()])).collect() == []


@pytest.mark.parametrize(
    "job",
    [
        learning.attack_kind_classifier,
        learning.flow_clusters,
        learning.legit_rate_mixture,
    ],
)
def test_empty_input_returns_no_rows(spark, empty, job):
    assert job(spark, empty).collect() == []
