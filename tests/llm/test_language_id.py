"""Test the CRF against brute-force enumeration and check its accuracy on held-out texts."""

import random
from itertools import pairwise, product
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from floodgauge.llm import queries
from floodgauge.llm.language_id import (
    TrainingConfig,
    fit_language_model,
    identify_languages,
    load_language_model,
    save_language_model,
)
from floodgauge.llm.word_crf import WordCrf, forward_backward, extract_normalised_words
from floodgauge.sources.workspace import create_local_dataframe
from tests.llm.corpus import (
    create_documents_df,
    to_sorted_tuples,
    make_edge_case_rows,
    add_conflicting_columns,
)

# Three synthetic languages that share the syllable "na".
SYLLABLES = {
    "aa": "ka ki ku ta ti na",
    "bb": "lor mel sch ung ber na",
    "cc": "жи ше ба ро ду na",
}
FAST_TRAINING_CONFIG = TrainingConfig(documents_per_language=40, passes=2, shards=2)


def generate_language_text(language, num_words, seed):
    rng = random.Random(seed)
    syllables = SYLLABLES[language].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def labelled_df(spark):
    rows = [
        (generate_language_text(language, 200, seed), language)
        for language in SYLLABLES
        for seed in range(50)
    ]
    rows += [rows[0], (None, "aa"), ("ka ki", None), ("123", "digits")]
    return add_conflicting_columns(
        create_local_dataframe(spark, rows, "text string, lang string")
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(labelled_df(spark), FAST_TRAINING_CONFIG)


def enumerate_label_sequences(scores, transitions):
    """Return the probability of every possible label sequence for one chain."""
    paths = list(product(range(len(transitions)), repeat=len(scores)))
    path_scores = [
        sum(scores[index] for index in enumerate(path))
        + sum(transitions[pair] for pair in pairwise(path))
        for path in paths
    ]
    return dict(zip(paths, np.exp(path_scores) / np.exp(path_scores).sum()))


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(1)
    bounds = np.array([0, 2, 2, 7, 8, 11])
    scores = rng.normal(size=(11, 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros((11, 3))
    pair_counts = np.zeros((3, 3))
    for start, end in pairwise(bounds):
        for path, probability in enumerate_label_sequences(
            scores[start:end], transitions
        ).items():
            marginals[np.arange(start, end), np.array(path, int)] += probability
            for pair in pairwise(path):
                pair_counts[pair] += probability
    actual = forward_backward(scores, bounds, transitions, count_pairs=True)
    assert np.allclose(actual[0], marginals) and np.allclose(actual[1], pair_counts)


def test_log_likelihood_gradient_matches_finite_difference():
    def log_likelihood(crf):
        word_indices, feature_indices = crf.features(words.vocabulary.take(words.codes))
        scores = np.array(
            [
                crf.weights[:, feature_indices[word_indices == i]].sum(axis=1)
                for i in range(4)
            ]
        )
        return np.log(enumerate_label_sequences(scores, crf.transitions)[tuple(labels)])

    words = extract_normalised_words(pa.array(["Kaki, 12 na lorung na"]))
    labels = np.array([0, 0, 1, 1])
    untrained_crf = WordCrf.untrained(["aa", "bb"], pa.array(["na"]), np.array([5]))
    start, direction = np.random.default_rng(2).normal(
        0, 0.1, (2, len(untrained_crf.parameters))
    )
    ll_plus, ll_minus = (
        log_likelihood(untrained_crf.moved_by(start + step * direction))
        for step in (1e-4, -1e-4)
    )
    derivative = untrained_crf.moved_by(start).gradient(words, labels) @ direction
    assert derivative == pytest.approx((ll_plus - ll_minus) / 2e-4, rel=1e-3)


def test_detects_language_switches_and_labels_shared_words_by_context(spark, model):
    text = f"{generate_language_text('aa', 9, 'a')} kaki lorung na mel {generate_language_text('bb', 26, 'b')} sch 42 жише na роду"
    prediction = identify_languages(
        create_documents_df(spark, [(1, text)]), model
    ).first()
    assert list(map(tuple, prediction.spans)) == [
        ("aa", 0, 10),
        ("bb", 10, 40),
        ("cc", 40, 43),
    ]
    assert (prediction.lang_pred, prediction.score) == (
        "bb",
        pytest.approx(30 / 43, abs=0.02),
    )


def test_handles_edge_case_rows(spark, model):
    long_mixed_text = f"{generate_language_text('aa', 20_000, 1)} {generate_language_text('cc', 30_000, 1)}"
    rows = [
        *make_edge_case_rows(),
        (1, "12 + 3 = 15 \N{COMBINING ACUTE ACCENT}"),
        (2, long_mixed_text),
    ]
    predictions = identify_languages(
        add_conflicting_columns(create_documents_df(spark, rows)), model
    ).collect()
    assert [row.doc_id for row in predictions] == [doc_id for doc_id, _ in rows]
    for row, (_, text) in zip(predictions, rows):
        assert row.lang_pred in (
            SYLLABLES if any(map(str.isalpha, text or "")) else ["und"]
        )
        assert 0 <= row.score <= 1 and (row.lang_pred == "und") == (row.score == 0)
    assert predictions[-1].lang_pred == "cc"
    assert identify_languages(create_documents_df(spark, []), model).collect() == []


def test_model_is_reproducible_after_save_and_load(spark, model, tmp_path):
    retrained = fit_language_model(
        labelled_df(spark).repartition(5), FAST_TRAINING_CONFIG
    )
    save_language_model(spark, retrained, str(tmp_path / "model"))
    loaded = load_language_model(spark, str(tmp_path / "model"))
    assert loaded.languages == model.languages == tuple(SYLLABLES)
    assert loaded.lexicon == model.lexicon and np.array_equal(
        loaded.parameters, model.parameters
    )


def test_predicts_undetermined_without_training_data(spark):
    empty_model = fit_language_model(labelled_df(spark).limit(0))
    predictions_df = identify_languages(
        create_documents_df(spark, [(1, "ka ki")]), empty_model
    )
    assert to_sorted_tuples(predictions_df) == [(1, "und", 0.0, [])]


def test_recorded_documents(spark, recorded):
    labels = dict(
        queries.read_table(spark, recorded).select("doc_id", "lang").collect()
    )
    predictions = queries.language_predictions(spark, recorded).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(labels)
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in predictions
    )
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        >= 0.98
    )
