"""Word-level language identification for texts that may switch language at any point.

Only whole documents are labelled, so the CRF is trained on chains that concatenate snippets of
documents in different languages. Training uses iterative parameter mixing (McDonald et al., 2010):
each task runs AdaGrad over its shard, and Spark averages the results after every epoch.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, desc, lit, pmod, struct, xxhash64

from floodgauge.llm.frames import materialise_for_join, materialise
from floodgauge.llm.probing import group_by_bucket, run_bounds
from floodgauge.llm.word_crf import WordCrf, extract_normalised_words
from floodgauge.llm.words import (
    Words,
    lengths_to_offsets,
    to_list_array,
    concat_ranges,
    rebatch_by_text_bytes,
)
from floodgauge.operators.ordering import top_n_per_group
from floodgauge.sources.workspace import create_local_dataframe

UNDETERMINED = "und"

_PREDICTION_SCHEMA = (
    "doc_id long, lang_pred string, score double, "
    "spans array<struct<lang: string, start: long, end: long>>"
)
_MODEL_SCHEMA = "languages array<string>, lexicon array<string>, classes array<long>, parameters array<double>"
_OVERSAMPLING_FACTOR = 2
_MAX_SNIPPET_WORDS = 32
_SNIPPETS_PER_CHAIN = 4
_CHAINS_PER_STEP = 32
_LEARNING_RATE = 0.2
_MIN_LEXICON_COUNT = 3
# Number of bins for the share of a word's dominant language. A lexicon class is (language, bin).
_SHARE_BANDS = 4
# Budget for a batch's text bytes multiplied by the number of languages.
_BATCH_BUDGET = 32 * 1024 * 1024

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. The model and lexicon use at most `documents_per_language` full texts."""

    documents_per_language: int = 1000
    lexicon_words: int = 50_000
    passes: int = 3
    shards: int = 6


def _sample_per_language(labelled_docs: DataFrame, config: TrainingConfig) -> DataFrame:
    """Return a deterministic, hash-based sample of distinct texts for each language."""
    texts = (
        labelled_docs.select("lang", "text")
        .dropna()
        .filter(col("text").rlike(r"\p{L}"))
    )
    texts = texts.withColumn("draw", xxhash64("text"))
    hashes = materialise(texts.select("lang", "draw").distinct())
    sample_size = config.documents_per_language
    # Downsample first so that ranking a large language doesn't become a straggler task.
    candidates = hashes.join(
        materialise_for_join(hashes.groupBy("lang").count()), "lang"
    )
    candidates = candidates.filter(
        pmod("draw", "count") < _OVERSAMPLING_FACTOR * sample_size
    ).drop("count")
    sampled_keys = top_n_per_group(candidates, ["lang"], ["draw"], sample_size)
    sample = texts.join(
        materialise_for_join(sampled_keys), ["lang", "draw"]
    ).dropDuplicates(["lang", "draw"])
    return materialise(sample.withColumn("bucket", col("place") % config.shards))


def _count_words(batches: Batches) -> Batches:
    for batch in rebatch_by_text_bytes(batches):
        words = extract_normalised_words(batch["text"])
        languages = batch["lang"].take(np.repeat(np.arange(len(batch)), words.counts))
        occurrences = pa.table(
            {"word": words.vocabulary.take(words.codes), "lang": languages}
        )
        counts = occurrences.group_by(["word", "lang"], use_threads=False).aggregate(
            [([], "count_all")]
        )
        yield from counts.to_batches()


def _initialise_model(sample: DataFrame, config: TrainingConfig) -> WordCrf:
    languages = sorted(row.lang for row in sample.select("lang").distinct().collect())
    share_bin = ceil(_SHARE_BANDS * F.max("uses") / F.sum("uses"))
    dominant_language = F.max(struct("uses", "lang"))["lang"]
    lexicon = (
        sample.mapInArrow(_count_words, "word string, lang string, count_all long")
        .groupBy("word", "lang")
        .agg(F.sum("count_all").alias("uses"))
        .groupBy("word")
        .agg(
            F.sum("uses").alias("total"),
            xxhash64(dominant_language, share_bin).alias("class"),
        )
        .filter(col("total") >= _MIN_LEXICON_COUNT)
        .orderBy(desc("total"), "word")
        .limit(config.lexicon_words)
        .toArrow()
    )
    words = lexicon["word"].combine_chunks()
    classes = lexicon["class"].to_numpy()
    return WordCrf.untrained(languages, words, classes)


def _generate_training_chains(
    shard: pa.Table, model: WordCrf, seed: int
) -> Iterator[tuple[Words, np.ndarray]]:
    """Split the texts into snippets, shuffle them, and yield mini-batches of labelled chains."""
    rng = np.random.default_rng(seed)
    shard = shard.sort_by([("draw", "ascending"), ("lang", "ascending")])
    words = extract_normalised_words(shard["text"].combine_chunks())
    labels = np.repeat(
        list(map(model.languages.index, shard["lang"].to_pylist())), words.counts
    )
    offsets = np.cumsum(rng.integers(1, _MAX_SNIPPET_WORDS + 1, len(labels)))
    offsets = np.union1d(offsets[offsets < len(labels)], words.bounds)
    order = rng.permutation(len(offsets) - 1)
    snippets_per_step = _SNIPPETS_PER_CHAIN * _CHAINS_PER_STEP
    for start in range(0, len(order), snippets_per_step):
        snippets = order[start : start + snippets_per_step]
        lengths = offsets[snippets + 1] - offsets[snippets]
        word_indices = concat_ranges(offsets[snippets], lengths)
        bounds = np.append(
            lengths_to_offsets(lengths)[:-1:_SNIPPETS_PER_CHAIN], len(word_indices)
        )
        yield Words(words.vocabulary, words.codes[word_indices], bounds), labels[
            word_indices
        ]


def _train_epoch(
    sample: DataFrame, initial_model: WordCrf, epoch: int, num_shards: int
) -> WordCrf:
    def train_shard(shard: pa.Table) -> pa.Table:
        model, squared_gradient_sum = initial_model, 1.0
        for chains, labels in _generate_training_chains(shard, initial_model, epoch):
            gradient = model.gradient(chains, labels)
            squared_gradient_sum = squared_gradient_sum + gradient**2
            model = model.moved_by(
                _LEARNING_RATE * gradient / np.sqrt(squared_gradient_sum)
            )
        delta = model.parameters - initial_model.parameters
        return pa.table({"place": np.flatnonzero(delta), "change": delta[delta != 0]})

    # Sum as decimals so that the model doesn't depend on the order in which tasks finish.
    delta_sum = (
        F.sum(col("change").cast("decimal(18, 9)")).cast("double").alias("change")
    )
    deltas = group_by_bucket(sample, num_shards).applyInArrow(
        train_shard, "place long, change double"
    )
    deltas = deltas.groupBy("place").agg(delta_sum).toArrow()
    step = np.zeros_like(initial_model.parameters)
    step[deltas["place"].to_numpy()] = deltas["change"].to_numpy() / num_shards
    return initial_model.moved_by(step)


def fit_language_model(
    labelled_docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> WordCrf:
    """Train on `text` and `lang`, skipping rows where either is null or the text has no letters.

    Duplicate texts count once. The model is independent of row order and partitioning.
    """
    sample = _sample_per_language(labelled_docs, config)
    model = _initialise_model(sample, config)
    for epoch in range(config.passes if model.languages else 0):
        model = _train_epoch(sample, model, epoch, config.shards)
    return model


def save_language_model(spark: SparkSession, model: WordCrf, path: str) -> None:
    """Write the model to a new directory as a single Parquet row."""
    row = (
        model.languages,
        model.lexicon.to_pylist(),
        model.lexicon_classes,
        model.parameters,
    )
    create_local_dataframe(spark, [row], _MODEL_SCHEMA).write.parquet(path)


def load_language_model(spark: SparkSession, path: str) -> WordCrf:
    languages, lexicon, *numeric_arrays = (
        column[0].values for column in spark.read.parquet(path).toArrow()
    )
    return WordCrf(
        tuple(languages.to_pylist()),
        lexicon,
        *(array.to_numpy() for array in numeric_arrays),
    )


def _predict_batch(batch: pa.RecordBatch, model: WordCrf) -> pa.RecordBatch:
    words = extract_normalised_words(batch["text"])
    probabilities = model.probabilities(words)
    languages = pa.array([*model.languages, UNDETERMINED])
    rows = np.repeat(np.arange(len(batch)), words.counts)
    expected_counts = np.stack(
        [np.bincount(rows, column, len(batch)) for column in probabilities.T], axis=1
    )

    labels = probabilities.argmax(axis=1)
    span_bounds = np.union1d(run_bounds(labels), words.bounds)
    starts = span_bounds[:-1]
    doc_offsets = words.bounds[rows[span_bounds[:-1]]]
    spans = pa.StructArray.from_arrays(
        [
            languages.take(labels[starts]),
            starts - doc_offsets,
            span_bounds[1:] - doc_offsets,
        ],
        ["lang", "start", "end"],
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "lang_pred": languages.take(
                np.where(
                    words.counts, expected_counts.argmax(axis=1), len(languages) - 1
                )
            ),
            "score": np.minimum(
                expected_counts.max(axis=1) / np.maximum(words.counts, 1), 1.0
            ),
            "spans": to_list_array(np.searchsorted(starts, words.bounds), spans),
        }
    )


def identify_languages(docs: DataFrame, model: WordCrf) -> DataFrame:
    """Predict languages from `text`, returning `doc_id`, `lang_pred`, `score` and `spans` per row.

    `lang_pred` is the language with the largest expected share of the words, and `score` is that
    share; ties are broken alphabetically. `spans` are runs of a single language, given as
    end-exclusive offsets into the words that contain a letter.

    A text that is null or has no letters is `und` with score 0, as is every text if the model has
    no languages. Long texts are not truncated. Rows are scored independently, so null ids,
    duplicate rows and empty input are supported. Other columns are ignored.
    """
    texts = docs.select(col("doc_id").cast("long"), "text")
    if not model.languages:
        texts = texts.withColumn("text", lit(""))
        model = WordCrf.untrained([UNDETERMINED], model.lexicon, model.lexicon_classes)

    def predict(batches: Batches) -> Batches:
        for batch in rebatch_by_text_bytes(
            batches, _BATCH_BUDGET // max(len(model.languages), 4)
        ):
            yield _predict_batch(batch, model)

    return texts.mapInArrow(predict, _PREDICTION_SCHEMA)
