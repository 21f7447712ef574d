"""Replaces personal data (PII) with realistic surrogates that are consistent across the corpus.

Mentions are detected once and materialised. A candidate surrogate is then derived from the secret
key for each distinct entity. If it collides with a real entity in the corpus or with another
entity's surrogate, the entity is retried with a new candidate. The mapping is therefore one-to-one,
and no surrogate equals a real value detected in the corpus.
"""

import warnings
from collections.abc import Iterator
from functools import partial
from itertools import compress, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_set,
    lit,
    struct,
    udf,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from floodgauge.llm.entities import PREFILTER_PATTERNS, find_mentions
from floodgauge.llm.frames import (
    ROW_KEY,
    materialise_for_join,
    make_struct,
    row_key,
    materialise,
    join_findings,
)
from floodgauge.llm.surrogates import propose, match_original_format
from floodgauge.operators.hot_keys import join_lookup

# Spark redacts config entries with "secret" in their name from its logs.
KEY_SETTING = "spark.floodgauge.surrogates.secret"
TRIAL_KEY = "trial"

_ENTITY_KEY = ["kind", "value"]
_MENTION_SCHEMA = pa.schema(
    {
        "row_hash": pa.int64(),
        "route": pa.int32(),
        "start": pa.int32(),
        "end": pa.int32(),
    }
    | dict.fromkeys(_ENTITY_KEY, pa.string())
)


def get_surrogate_key(spark: SparkSession) -> str:
    """Return the secret key from the session config, or warn and fall back to `TRIAL_KEY`.

    The fallback is public, so it lets anyone test guesses of the real data.
    """
    key = spark.conf.get(KEY_SETTING, None)
    if not key:
        warnings.warn(
            f"{KEY_SETTING} is unset, so surrogates use a public key", stacklevel=2
        )
    return key or TRIAL_KEY


def _detect_mentions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Detect PII mentions, using a linear-time prefilter to select the patterns for each text."""
    for batch in batches:
        batch = batch.filter(
            pc.match_substring_regex(
                batch["text"], "|".join(PREFILTER_PATTERNS.values())
            )
        )
        prefilter_hits = np.array(
            [
                pc.match_substring_regex(batch["text"], pattern)
                for pattern in PREFILTER_PATTERNS.values()
            ]
        )
        mentions = [
            row | mention._asdict()
            for row, row_hits in zip(batch.to_pylist(), prefilter_hits.T)
            for mention in find_mentions(
                row["text"], tuple(compress(PREFILTER_PATTERNS, row_hits))
            )
        ]
        yield pa.RecordBatch.from_pylist(mentions, _MENTION_SCHEMA)


def build_surrogate_table(entities: DataFrame, key: str) -> DataFrame:
    """Assign a unique `surrogate` to each distinct (`kind`, `value`) pair.

    If candidates collide within an attempt, the entity that sorts first gets the surrogate.
    """
    pending = materialise(entities.select(_ENTITY_KEY).distinct())
    real_values = pending.select(col("value").alias("surrogate"))
    mapping = pending.withColumn("surrogate", col("value")).limit(0)
    for attempt in count():
        if pending.isEmpty():
            return mapping
        candidate_udf = udf(
            partial(propose, key.encode(), attempt=attempt), "string", useArrow=True
        )
        assigned = materialise(
            pending.withColumn("surrogate", candidate_udf(*_ENTITY_KEY))
            .groupBy("surrogate")
            .agg(F.min(struct(*_ENTITY_KEY)).alias("winner"))
            .join(
                real_values.union(mapping.select("surrogate")), "surrogate", "left_anti"
            )
            .select("winner.*", "surrogate")
        )
        mapping = mapping.unionByName(assigned)
        pending = materialise(pending.join(assigned, _ENTITY_KEY, "left_anti"))


def _apply_edits(text: str | None, edits: list | None) -> str | None:
    if edits is None:
        return None
    parts, position = [], 0
    for start, end, kind, surrogate in sorted(edits):
        parts += [
            text[position:start],
            match_original_format(text[start:end], kind, surrogate),
        ]
        position = end
    return "".join([*parts, text[position:]])


def replace_personal_data(
    docs: DataFrame, key: str, count_column: str | None = None
) -> DataFrame:
    """Replace personal data in each row's `text` with surrogates: names, e-mail and IP addresses,
    and phone, card, bank account and social security numbers.

    If `count_column` is set, the number of replacements is written to that column, overwriting any
    existing one. Null texts and texts without personal data are unchanged; long texts are scanned
    in full. Null ids are preserved, and duplicate rows are rewritten identically. Empty input
    gives empty output.
    """
    texts = docs.select(*row_key(), "text")
    mentions = materialise(
        texts.mapInArrow(_detect_mentions, from_arrow_schema(_MENTION_SCHEMA))
    )
    edits = (
        join_lookup(mentions, build_surrogate_table(mentions, key), _ENTITY_KEY)
        .groupBy(*ROW_KEY)
        .agg(collect_set(struct("start", "end", "kind", "surrogate")).alias("edits"))
    )
    apply_edits_udf = udf(_apply_edits, "string", useArrow=True)

    def build_result(findings: Column) -> Column:
        edited_text = apply_edits_udf(
            when(findings.isNotNull(), col("text")), findings["edits"]
        )
        num_edits = coalesce(array_size(findings["edits"]), lit(0)).cast("long")
        return make_struct(
            text=coalesce(edited_text, "text"),
            **{count_column: num_edits} if count_column else {},
        )

    return join_findings(docs, materialise_for_join(edits), build_result)
