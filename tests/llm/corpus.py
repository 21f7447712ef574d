"""Small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from floodgauge.sources.workspace import create_local_dataframe

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "bucket",
    "count",
    "end",
    "first",
    "hits",
    "ids",
    "item",
    "kept",
    "key",
    "kind",
    "lot",
    "n_words",
    "node",
    "odd.name",
    "overlaps",
    "position",
    "rank",
    "route",
    "row_hash",
    "run",
    "score",
    "secrets",
    "shard",
    "size",
    "slot",
    "start",
    "value",
    "words",
)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_random_text(num_words: int, seed: object, vocab_size: int = 5000) -> str:
    """Generate a text of `num_words` random words."""
    rng = random.Random(str(seed))
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def make_edge_case_rows(long_text_length: int = 60_000) -> list[tuple]:
    """Build rows with null, empty, blank and long texts, null, reused and extreme IDs, and a duplicate."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c"),
        (9004, generate_random_text(long_text_length, "long")),
        (9005, "x" * long_text_length),
        (9006, "no\u00a0break\u2028 \x00 \x1c 😀 İß ▁"),
        (9007, generate_random_text(60, "twice")),
        (9007, generate_random_text(60, "twice")),
        (9008, generate_random_text(60, "one")),
        (9008, generate_random_text(60, "other")),
        (None, generate_random_text(60, "nameless")),
        (None, None),
        (-(2**63), generate_random_text(60, "least")),
        (2**63 - 1, generate_random_text(60, "greatest")),
    ]


def create_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_local_dataframe(spark, rows, "doc_id long, text string").coalesce(3)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def to_sorted_tuples(data: DataFrame | Iterable[Sequence]) -> list[tuple]:
    rows = data.collect() if isinstance(data, DataFrame) else data
    return sorted(map(tuple, rows), key=repr)
