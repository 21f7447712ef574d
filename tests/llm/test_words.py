"""Test the array kernels against a pure Python reference."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from floodgauge.llm.words import Words, rebatch_by_text_bytes
from tests.llm.corpus import words_of

texts_strategy = st.lists(
    st.none() | st.text(" \t\n\x0b\x0c\r\x1c\x85\u00a0abé😀", max_size=30), max_size=6
)


@settings(deadline=None)
@given(texts_strategy)
def test_splits_words_on_ascii_whitespace_only(texts):
    words = Words.of(pa.array(texts, pa.string()))
    decoded_words = words.vocabulary.take(words.codes).to_pylist()
    words_per_text = [
        decoded_words[start:end] for start, end in zip(words.bounds, words.bounds[1:])
    ]
    assert words_per_text == list(map(words_of, texts))


@settings(deadline=None)
@given(texts_strategy, st.integers(1, 4))
def test_rolling_hashes_match_iff_ngrams_are_equal(texts, width):
    words = Words.of(pa.array(texts, pa.string()))
    _, starts = words.windows(width)
    hashes = words.rolling_hash().of(starts, starts + width).tolist()
    words_per_text = list(map(words_of, texts))
    ngrams = [
        tuple(tokens[i : i + width])
        for tokens in words_per_text
        for i in range(len(tokens) - width + 1)
    ]
    assert (
        len(set(hashes))
        == len(set(ngrams))
        == len(set(zip(hashes, ngrams, strict=True)))
    )


@settings(deadline=None)
@given(st.lists(texts_strategy, max_size=4), st.integers(1, 80))
def test_rebatching_preserves_rows_and_limits_batch_size(text_batches, byte_limit):
    batches = [
        pa.record_batch({"text": pa.array(texts, pa.string())})
        for texts in text_batches
    ]
    rebatched = [
        batch["text"].to_pylist()
        for batch in rebatch_by_text_bytes(batches, byte_limit)
    ]
    assert sum(rebatched, []) == sum(text_batches, [])
    sizes = [
        np.sum([len((text or "").encode()) + 1 for text in batch[:-1]])
        for batch in rebatched
    ]
    assert all(size < byte_limit for size in sizes)
