"""Exact substring deduplication using fixed-size blocks as anchors.

1. Index. Split each text into non-overlapping blocks of half the minimum repeat length, so that
   every repeat contains a complete block.
2. Probe. Look up every sliding window of that width in the index. Both the indexed block and the
   matching window count as hits.
3. Extend. Expand each hit into every minimum-length window that contains it. An extension is
   confirmed if another hit extends to the same words. Identical extensions hash to the same
   bucket, which avoids comparing a block's hits pairwise.
4. Merge overlapping extensions into maximal repeat spans and remove them.
"""

import re
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    lit,
    regexp_count,
    transform,
    udf,
    when,
)

from floodgauge.llm.frames import (
    ROW_KEY,
    let,
    make_struct,
    with_deterministic_order,
    row_key,
    materialise,
    array_sum,
    join_findings,
)
from floodgauge.llm.probing import Probes, bucket_count, find_repeated_keys
from floodgauge.llm.words import WORD_PATTERN, Words, lengths_to_offsets

MIN_REPEAT_WORDS = 35

_DEDUP_RESULT_SCHEMA = (
    "struct<text: string, repeats: array<struct<start: int, end: int>>>"
)
_WORD_AND_SPACE = re.compile(r"\S+\s*", re.ASCII)


def _build_block_probes(batch: pa.RecordBatch, block: int) -> Probes:
    """Build a probe for every window of `block` words, indexing the block-aligned windows."""
    words = Words.of(batch["text"])
    rows, starts = words.windows(block)
    hashes = words.rolling_hash().of(starts, starts + block)
    is_aligned = (starts - words.bounds[rows]) % block == 0
    return Probes(
        hashes, {"key": hashes, "route": batch["route"].to_numpy()[rows]}, is_aligned
    )


def _pack_row_and_key(rows: np.ndarray, keys: np.ndarray) -> pa.Array:
    return pa.array(rows.astype(np.int64) << 32 | keys.astype(np.uint32))


def _build_extension_probes(batch: pa.RecordBatch, block: int, width: int) -> Probes:
    """Build a probe for every window of `width` words that contains a hit."""
    words = Words.of(batch["text"])
    hits = batch["hits"]
    hasher = words.rolling_hash()
    rows, starts = words.windows(block)
    hit_keys = _pack_row_and_key(
        hits.value_parent_indices().to_numpy(), hits.flatten().to_numpy()
    )
    is_hit = np.zeros(len(words.codes), bool)
    is_hit[starts] = pc.is_in(
        _pack_row_and_key(rows, hasher.of(starts, starts + block)), hit_keys
    )

    hits_before = lengths_to_offsets(is_hit)
    rows, starts = words.windows(width)
    contains_hit = hits_before[starts + width - block + 1] > hits_before[starts]
    rows, starts = rows[contains_hit], starts[contains_hit]
    columns = {name: batch[name].to_numpy()[rows] for name in ROW_KEY}
    columns["start"] = starts - words.bounds[rows]
    columns["key"] = words.rolling_hash(seed=1).of(starts, starts + width)
    return Probes(hasher.of(starts, starts + width), columns)


def _find_repeat_starts(docs: DataFrame, width: int) -> DataFrame:
    """Return the `starts` of the confirmed extensions for each document that has a repeat."""
    block = (width + 1) // 2
    texts = with_deterministic_order(docs.select(*row_key(), "text"))
    num_buckets = bucket_count(texts)
    hits = find_repeated_keys(
        texts.drop("row_hash"),
        partial(_build_block_probes, block=block),
        {"key": "int", "route": "int"},
        num_buckets,
    )
    hits = materialise(hits.groupBy("route").agg(collect_set("key").alias("hits")))
    extensions = find_repeated_keys(
        materialise(texts.join(hits, "route")),
        partial(_build_extension_probes, block=block, width=width),
        {"key": "long", "row_hash": "long", "route": "int", "start": "int"},
        num_buckets,
    )
    return extensions.groupBy(*ROW_KEY).agg(collect_set("start").alias("starts"))


def _merge_repeat_spans(
    confirmed_starts: list[int], width: int
) -> list[tuple[int, int]]:
    starts = np.sort(confirmed_starts)
    groups = np.split(starts, np.flatnonzero(np.diff(starts) > width) + 1)
    return [(int(group[0]), int(group[-1]) + width) for group in groups]


def _remove_repeat_spans(
    text: str | None, starts: list[int] | None, width: int
) -> dict | None:
    if starts is None:
        return None
    words = _WORD_AND_SPACE.findall(text)
    repeats = _merge_repeat_spans(starts, width)
    indent = text[: _WORD_AND_SPACE.search(text).start()]
    for start, end in reversed(repeats):
        del words[start:end]
    spans = [{"start": start, "end": end} for start, end in repeats]
    return {"text": indent + "".join(words), "repeats": spans}


def remove_repeats(docs: DataFrame, min_words: int = MIN_REPEAT_WORDS) -> DataFrame:
    """Remove every sequence of `min_words` words that occurs more than once in the corpus.

    All occurrences are removed, including the first, along with each word's trailing whitespace.
    Returns every row with the remaining `text`, plus `repeats` (word offsets in the input, end
    exclusive), `n_words` (input word count) and `n_removed`, replacing any columns of those names.

    Null, blank and short texts are unchanged, and long texts are searched in full. IDs are not
    used, so they may be null or non-unique; duplicate rows count as repeats. Empty input returns
    an empty DataFrame. Extensions are compared using two independent 64-bit hashes, one of which
    selects the bucket, so the false positive rate is below one in 10^12 at any corpus size.
    """
    if min_words < 1:
        raise ValueError("least_words must be positive")
    dedup_udf = udf(
        lambda text, starts: _remove_repeat_spans(text, starts, min_words),
        _DEDUP_RESULT_SCHEMA,
        useArrow=True,
    )

    def build_output(deduped: Column) -> Column:
        repeats = coalesce(deduped["repeats"], array())
        return make_struct(
            text=coalesce(deduped["text"], "text"),
            repeats=repeats,
            n_words=coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast(
                "long"
            ),
            n_removed=array_sum(
                transform(repeats, lambda span: span["end"] - span["start"])
            ),
        )

    def deduplicate_text(matches: Column) -> Column:
        return let(
            dedup_udf(when(matches.isNotNull(), col("text")), matches["starts"]),
            build_output,
        )

    return join_findings(
        docs, materialise(_find_repeat_starts(docs, min_words)), deduplicate_text
    )
