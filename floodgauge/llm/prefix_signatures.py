"""Shingle sets and token-combination signatures for prefix filtering.

The scheme follows Wang et al., "Local Similarity Search for Unstructured Text" (2016). A set's
tokens are sorted by ascending frequency. A rare token is a signature by itself. Frequent tokens
are partitioned into groups, and a signature combines k tokens of one group, which is far more
selective. Another set can contain k - 1 tokens of each group and still share no signature, so the
prefix is extended until such a set would be missing more tokens than the threshold allows.
"""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations, pairwise
from operator import xor

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from floodgauge.llm.words import Words, lengths_to_offsets, mix64, concat_ranges

SKETCH_WORDS = 16


@dataclass(frozen=True)
class ShingleSets:
    """Sets of 64-bit shingle hashes, where set `i` is `tokens[bounds[i]:bounds[i + 1]]`."""

    tokens: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "ShingleSets":
        """Shingle the ASCII-lowercased texts. A text shorter than `width` words is one shingle."""
        words = Words.of(pc.ascii_lower(texts))
        counts = np.minimum(words.counts, np.maximum(words.counts - width + 1, 1))
        starts = concat_ranges(words.bounds[:-1], counts)
        bounds = lengths_to_offsets(counts)
        ends = starts + np.repeat(np.minimum(words.counts, width), counts)
        tokens = words.rolling_hash().of(starts, ends)
        for start, end in pairwise(bounds.tolist()):
            tokens[start:end].sort()
        is_new = np.ones(len(tokens) + 1, bool)
        is_new[1:-1] = tokens[1:] != tokens[:-1]
        is_new[bounds] = True
        return cls(tokens[is_new[:-1]], lengths_to_offsets(is_new)[bounds])

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def digests(self) -> pa.Array:
        """Return a 128-bit digest for each set. Equal sets have equal digests."""
        prefix_sums = np.zeros((2, len(self.tokens) + 1), np.uint64)
        np.cumsum([self.tokens, mix64(self.tokens)], axis=1, out=prefix_sums[:, 1:])
        return pa.array(
            [pair.tobytes() for pair in np.diff(prefix_sums[:, self.bounds]).T],
            pa.binary(),
        )

    def sketches(self) -> np.ndarray:
        """Return an XOR bitmap sketch for each set.

        Each token flips one bit, so the Hamming distance between two sketches is a lower bound on
        the size of the sets' symmetric difference.
        """
        sketches = np.zeros((len(self.sizes), SKETCH_WORDS), np.uint64)
        rows = np.repeat(np.arange(len(self.sizes)), self.sizes)
        columns = ((self.tokens >> 6) % SKETCH_WORDS).astype(np.int64)
        np.bitwise_xor.at(sketches, (rows, columns), np.uint64(1) << (self.tokens & 63))
        return sketches.view(np.int64)


@dataclass(frozen=True)
class PrefixScheme:
    """Generates prefix signatures, combining tokens according to their frequency class.

    Tokens in at most `class_limits[0]` sets are used alone, those up to the next limit are
    combined in pairs, and so on.
    """

    percent: int
    class_limits: Sequence[int]

    def least_overlap(self, size: int) -> int:
        return -(-size * self.percent // 100)

    def signatures(
        self, size: int, tokens: Sequence[int], frequencies: Sequence[int]
    ) -> Iterator[tuple[int, int]]:
        """Yield a set's signatures, given the tokens it shares with other sets, rarest first.

        Each is paired with its `reach`: an upper bound on the overlap with any set that shares no
        earlier signature. Larger sets use more groups, which keeps the number of combinations
        proportional to the size. Two sets are matched in the size band of the smaller one.
        """
        for band in range(self.least_overlap(size).bit_length(), size.bit_length() + 1):
            yield from self._in_band(
                band, self.least_overlap(size), tokens, frequencies
            )

    def _groups_per_class(self, band: int) -> int:
        """Return a group count low enough that two similar sets must share a full combination."""
        incomplete_tokens = sum(range(len(self.class_limits) + 1))
        return (self.least_overlap(1 << (band - 1)) - 1) // (incomplete_tokens + 1)

    def _in_band(
        self,
        band: int,
        min_overlap: int,
        tokens: Sequence[int],
        frequencies: Sequence[int],
    ) -> Iterator[tuple[int, int]]:
        num_groups = self._groups_per_class(band)
        tokens_by_group = defaultdict(list)
        max_overlap = len(tokens)
        for token, frequency in zip(tokens, frequencies):
            if max_overlap < min_overlap:
                return
            num_extra_tokens = (
                bisect_left(self.class_limits, frequency) if num_groups else 0
            )
            group_tokens = (
                tokens_by_group[num_extra_tokens, token % num_groups]
                if num_extra_tokens
                else []
            )
            for extra_tokens in combinations(group_tokens, num_extra_tokens):
                yield reduce(xor, extra_tokens, token ^ band), max_overlap
            max_overlap -= len(group_tokens) >= num_extra_tokens
            group_tokens.append(token)
