"""A linear-chain conditional random field (CRF) for word-level language identification."""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from floodgauge.llm.words import (
    RollingHash,
    Words,
    lengths_to_offsets,
    mix64,
    concat_ranges,
)

FEATURE_SLOTS = 1 << 16
NGRAM_LENGTHS = (1, 2, 3)
AFFIX_LENGTHS = (1, 2, 3, 4)

_WORDS_PER_BATCH = 20_000
# Limit how much a single word can penalise a language, so that products don't underflow.
_MIN_LOG_POTENTIAL = -25.0


def extract_normalised_words(texts: pa.Array) -> Words:
    """Tokenise into lowercase words of only letters and marks, dropping words without letters."""
    words = Words.of(texts)
    letters = pc.replace_substring_regex(words.vocabulary, r"[^\pL\pM]+", "")
    letters = pc.if_else(
        pc.match_substring_regex(letters, r"\pL"), pc.utf8_lower(letters), ""
    )
    encoded = letters.dictionary_encode()
    codes = encoded.indices.to_numpy()[words.codes]
    return Words(encoded.dictionary, codes, words.bounds).without_empty()


def forward_backward(
    scores: np.ndarray,
    offsets: np.ndarray,
    transitions: np.ndarray,
    count_pairs: bool = False,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-word label marginals and, if `count_pairs` is set, expected transition counts.

    Sequence `i` has the label scores `scores[offsets[i]:offsets[i + 1]]`. Sequences are packed in
    time-major order, longest first, so that each time step is a single matrix multiplication.
    """
    lengths = np.diff(offsets)
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    step_starts = lengths_to_offsets(batch_sizes)
    ranks = np.argsort(np.argsort(-lengths, kind="stable"))
    packed_indices = step_starts[
        concat_ranges(np.zeros_like(lengths), lengths)
    ] + np.repeat(ranks, lengths)
    steps = [
        (slice(prev_start, prev_start + count), slice(start, start + count))
        for prev_start, start, count in zip(
            step_starts, step_starts[1:], batch_sizes[1:]
        )
    ]

    potentials = np.empty_like(scores)
    potentials[packed_indices] = scores
    potentials -= potentials.max(axis=1, keepdims=True)
    np.exp(np.maximum(potentials, _MIN_LOG_POTENTIAL, out=potentials), out=potentials)
    transition_potentials = np.exp(transitions - transitions.max()).astype(scores.dtype)
    ones = np.ones_like(transition_potentials)

    forward = potentials.copy()
    for prev, curr in steps:
        unnormalised = potentials[curr] * (forward[prev] @ transition_potentials)
        np.divide(unnormalised, unnormalised @ ones, out=forward[curr])
    pair_weights = np.zeros(transition_potentials.shape)
    for prev, curr in reversed(steps):
        backward = potentials[curr] @ transition_potentials.T
        if count_pairs:
            normalisers = (forward[prev] * backward) @ ones
            pair_weights += (forward[prev] / normalisers).T @ potentials[curr]
        backward /= backward @ ones
        potentials[prev] *= backward
        forward[prev] *= backward
    forward /= np.matmul(forward, ones, out=potentials)
    return (
        np.take(forward, packed_indices, axis=0, out=potentials),
        pair_weights * transition_potentials,
    )


@dataclass(frozen=True)
class WordCrf:
    """CRF language tagger with hashed word features.

    `lexicon_classes` holds the class of each word in `lexicon`; all other words are class 0.
    """

    languages: tuple[str, ...]
    lexicon: pa.Array
    lexicon_classes: np.ndarray
    parameters: np.ndarray

    @classmethod
    def untrained(
        cls, languages: list[str], lexicon: pa.Array, classes: np.ndarray
    ) -> "WordCrf":
        parameters = np.zeros(len(languages) * (len(languages) + FEATURE_SLOTS))
        return cls(tuple(languages), lexicon, classes, parameters)

    @property
    def transitions(self) -> np.ndarray:
        """Transition score matrix, indexed by previous language (row) and next (column)."""
        return self.parameters[: len(self.languages) ** 2].reshape(
            len(self.languages), -1
        )

    @property
    def weights(self) -> np.ndarray:
        """Weight matrix with one row per language and one column per hashed feature."""
        return self.parameters[len(self.languages) ** 2 :].reshape(-1, FEATURE_SLOTS)

    def moved_by(self, delta: np.ndarray) -> "WordCrf":
        return replace(self, parameters=self.parameters + delta)

    def features(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Extract n-gram, affix and lexicon class features as word indices and hash slots."""
        lengths = pc.utf8_length(words).to_numpy()
        word_ids = np.arange(len(words))
        offsets = lengths_to_offsets(lengths)
        code_points = np.frombuffer(
            "".join(words.to_pylist()).encode("utf-32-le"), np.uint32
        )
        hasher = RollingHash(mix64(code_points.astype(np.uint64)))
        templates = []
        for size in NGRAM_LENGTHS:
            counts = np.maximum(lengths - size + 1, 0)
            starts = concat_ranges(offsets[:-1], counts)
            templates.append(
                (np.repeat(word_ids, counts), hasher.of(starts, starts + size))
            )
        for size in AFFIX_LENGTHS:
            ids = np.flatnonzero(lengths >= size)
            templates.append((ids, hasher.of(offsets[ids], offsets[ids] + size)))
            templates.append(
                (ids, hasher.of(offsets[ids + 1] - size, offsets[ids + 1]))
            )
        lexicon_indices = pc.index_in(words, self.lexicon).fill_null(-1).to_numpy()
        classes = np.append(self.lexicon_classes, 0).astype(np.uint64)[lexicon_indices]
        templates.append((word_ids, mix64(classes)))
        slots = [
            (hashes + i) % FEATURE_SLOTS for i, (_, hashes) in enumerate(templates)
        ]
        return np.concatenate([indices for indices, _ in templates]), np.concatenate(
            slots
        ).view(np.int64)

    def _scores(self, word_ids: np.ndarray, slots: np.ndarray) -> np.ndarray:
        language_scores = [
            np.bincount(word_ids, weights[slots]) for weights in self.weights
        ]
        return np.stack(language_scores, axis=1, dtype=np.float32)

    def probabilities(self, words: Words) -> np.ndarray:
        """Return each word's marginal language probabilities, conditioned on its full text."""
        if not len(words.codes):
            return np.zeros((0, len(self.languages)), np.float32)
        starts = range(0, len(words.vocabulary), _WORDS_PER_BATCH)
        batches = (words.vocabulary.slice(start, _WORDS_PER_BATCH) for start in starts)
        scores = np.concatenate(
            [self._scores(*self.features(batch)) for batch in batches]
        )
        return forward_backward(
            scores.take(words.codes, axis=0), words.bounds, self.transitions
        )[0]

    def gradient(self, sequences: Words, labels: np.ndarray) -> np.ndarray:
        """Compute the gradient of the labels' log-likelihood.

        This is the observed minus the expected count of each transition and feature.
        """
        unique_codes, codes = np.unique(sequences.codes, return_inverse=True)
        word_ids, slots = self.features(sequences.vocabulary.take(unique_codes))
        scores = self._scores(word_ids, slots)[codes]
        marginals, transition_counts = forward_backward(
            scores, sequences.bounds, self.transitions, count_pairs=True
        )
        errors = np.eye(len(self.languages))[labels] - marginals
        word_errors = [np.bincount(codes, column) for column in errors.T]
        weight_grads = [
            np.bincount(slots, error[word_ids], FEATURE_SLOTS) for error in word_errors
        ]
        _, bigram_starts = sequences.windows(2)
        np.subtract.at(
            transition_counts, (labels[bigram_starts], labels[bigram_starts + 1]), 1
        )
        return np.concatenate([-transition_counts.ravel(), *weight_grads])
