"""Vectorised word tokenisation and rolling hashes for batches of texts."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Bytes of text a task processes per batch. The derived arrays use about 20 times as much memory.
BATCH_BYTES = 4 * 1024 * 1024

_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)


def rebatch_by_text_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows, ending each batch with the row that brings its `text` to `target_bytes`."""
    buffer, remaining = [], target_bytes
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch["text"]).fill_null(0).to_numpy() + 1)
        first_row, consumed = 0, 0
        while first_row < len(ends):
            last_row = min(
                int(np.searchsorted(ends, consumed + remaining)), len(ends) - 1
            )
            buffer.append(batch.slice(first_row, last_row + 1 - first_row))
            remaining -= ends[last_row] - consumed
            first_row, consumed = last_row + 1, ends[last_row]
            if remaining <= 0:
                yield pa.concat_batches(buffer)
                buffer, remaining = [], target_bytes
    if buffer:
        yield pa.concat_batches(buffer)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    return np.repeat(starts - lengths_to_offsets(lengths)[:-1], lengths) + np.arange(
        lengths.sum()
    )


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit integers with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    raw = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        (xxhash.xxh3_64_intdigest(item, seed) for item in raw), np.uint64, len(raw)
    )


class RollingHash:
    """Position-independent polynomial hash of any slice of a sequence, in constant time."""

    def __init__(self, item_hashes: np.ndarray):
        size = len(item_hashes)
        self._sums = np.zeros(size + 1, np.uint64)
        np.cumsum(
            item_hashes * np.cumprod(np.full(size, _BASE, np.uint64)),
            out=self._sums[1:],
        )
        self._shifts = np.cumprod(np.full(size + 1, _INVERSE_BASE, np.uint64))

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64((self._sums[ends] - self._sums[starts]) * self._shifts[starts])


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts.

    Text `i` consists of the words `vocabulary[codes[bounds[i]:bounds[i + 1]]]`.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenise texts on ASCII whitespace. Null texts produce no words."""
        tokens = pc.ascii_split_whitespace(texts.fill_null(""))
        encoded = tokens.flatten().dictionary_encode()
        offsets = lengths_to_offsets(tokens.value_lengths().to_numpy())
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), offsets
        ).without_empty()

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def without_empty(self) -> "Words":
        empty_indices = np.flatnonzero(
            (pc.binary_length(self.vocabulary).to_numpy() == 0)[self.codes]
        )
        offsets = self.bounds - np.searchsorted(empty_indices, self.bounds)
        return Words(self.vocabulary, np.delete(self.codes, empty_indices), offsets)

    def rolling_hash(self, seed: int = 0) -> RollingHash:
        return RollingHash(hash_strings(self.vocabulary, seed)[self.codes])

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and `codes` offset of each `width`-word window within a text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return np.repeat(np.arange(len(counts)), counts), concat_ranges(
            self.bounds[:-1], counts
        )
