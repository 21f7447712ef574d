"""Finds benchmark items in training texts by spaced seeds, with built-in functions only.

A seed hashes the words that a fixed mask selects from a window, and so survives a substitution at
any position that the mask ignores. Equal seeds align an item with a text, and the words around the
hit are then compared. The masks are lossless: wherever the tolerated substitutions fall, one of
them fits in between, so no overlap is missed.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    inline,
    isnotnull,
    least,
    lit,
    lower,
    regexp_extract_all,
    size,
    sort_array,
    when,
    xxhash64,
)

from floodgauge.llm.frames import (
    ROW_KEY,
    indices,
    let,
    materialise_for_join,
    make_struct,
    row_key,
    temp_column_name,
    with_struct_fields,
    join_findings,
)

_TOKEN_PATTERN = r"[\p{L}\p{N}\p{M}]+"


@dataclass(frozen=True)
class SpacedSeeds:
    """An overlap is `window` aligned words of which at most `substitutions` differ.

    A shorter item is its own window, and tolerates as many substitutions as the masks are sure to
    find in it. In a mask, 1 selects a word and 0 ignores it.
    """

    masks: tuple[str, ...] = ("111111", "1101111", "1111011")
    window: int = 16
    substitutions: int = 3

    def __post_init__(self):
        if not all(
            mask.strip("0") == mask and set(mask) <= set("01") for mask in self.masks
        ):
            raise ValueError("a mask consists of 0 and 1, and starts and ends with 1")
        if not self.is_lossless(self.window, self.substitutions):
            raise ValueError("these masks would miss some overlaps")

    def is_lossless(self, length: int, substitutions: int) -> bool:
        placed = [
            int(mask, 2) << at
            for mask in self.masks
            for at in range(length - len(mask) + 1)
        ]
        changes = map(
            sum, combinations([1 << at for at in range(length)], substitutions)
        )
        return all(any(not seed & changed for seed in placed) for changed in changes)

    def least_matches(self, item_words: Column) -> Column:
        """How many equal words a window must hold, for an item of this length."""

        def tolerated(length: int) -> int:
            counts = range(min(self.substitutions, length) + 1)
            return max(
                (count for count in counts if self.is_lossless(length, count)),
                default=0,
            )

        by_length = [length - tolerated(length) for length in range(self.window + 1)]
        return lit(by_length)[least(item_words, lit(self.window))]


def _with_words(texts: DataFrame) -> DataFrame:
    """Case and punctuation don't count."""
    words = regexp_extract_all(lower("text"), lit(_TOKEN_PATTERN), 0)
    return with_struct_fields(texts, make_struct(words=words)).drop("text")


def _generate_seeds(tokenised: DataFrame, scheme: SpacedSeeds) -> DataFrame:
    """One row for each mask at each `position` where it fits."""
    words = col("words")
    position = col("position")

    def seed(mask: str) -> Column:
        selected = [words[position + at] for at, bit in enumerate(mask) if bit == "1"]
        return when(position + len(mask) <= size(words), xxhash64(lit(mask), *selected))

    placed = tokenised.withColumn("position", explode(indices(size(words))))
    return placed.withColumn("seed", explode(array(*map(seed, scheme.masks)))).drop(
        "words"
    )


def _find_alignments(
    texts: DataFrame, items: DataFrame, scheme: SpacedSeeds
) -> DataFrame:
    """For each text with a hit: the items, and the word of the text at which each would start."""
    item_seeds = _generate_seeds(
        items.select("item", "words"), scheme
    ).withColumnRenamed("position", "at")
    hits = _generate_seeds(_with_words(texts), scheme).join(
        materialise_for_join(item_seeds.dropna()), "seed"
    )
    alignment = make_struct(item=col("item"), shift=col("position") - col("at"))
    return hits.groupBy(*ROW_KEY).agg(collect_set(alignment).alias("alignments"))


def _overlap_span(scheme: SpacedSeeds) -> Column:
    """The stretch of an aligned item that its qualifying windows cover, or null if none does."""
    item_words = col("item_words")
    shift = col("shift")
    last = scheme.least_matches(size(item_words)) - 1

    def measure(equal: Column) -> Column:
        def stretch(openers: Column) -> Column:
            first = openers[0]
            final = array_max(openers) + last
            return make_struct(
                start=equal[first] + shift,
                end=equal[final] + shift + 1,
                matches=final - first + 1,
                item_id=col("item_id"),
            )

        openers = F.filter(
            indices(size(equal) - last),
            lambda at: equal[at + last] - equal[at] < scheme.window,
        )
        return let(openers, lambda it: when(size(it) > 0, stretch(it)))

    places = indices(size(item_words))
    return let(
        F.filter(places, lambda at: item_words[at] == get("words", at + shift)), measure
    )


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, scheme: SpacedSeeds
) -> DataFrame:
    texts = docs.select(*row_key(), "text")
    items = _with_words(benchmark.select("item_id", "text").distinct())
    items = items.withColumn("item", xxhash64("item_id", "words"))
    suspects = _with_words(
        texts.join(
            materialise_for_join(_find_alignments(texts, items, scheme)), ROW_KEY
        )
    )
    aligned = suspects.select(*ROW_KEY, "words", inline("alignments")).join(
        materialise_for_join(items.withColumnRenamed("words", "item_words")), "item"
    )
    return materialise_for_join(
        with_struct_fields(aligned, make_struct(overlap=_overlap_span(scheme)))
        .filter(isnotnull("overlap"))
        .groupBy(*ROW_KEY)
        .agg(sort_array(collect_set("overlap")).alias("overlaps"))
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, scheme: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Add `contaminated` and `overlaps` with the items (`item_id`, `text`) of a benchmark.

    An overlap has its `start` and `end` among the text's words, its number of `matches` and the
    `item_id`. The two columns replace any of the same names.

    Null and empty texts and items overlap with nothing, nor do items shorter than every mask; long
    ones are searched whole. Null ids are carried along, each of repeated rows gets the same result,
    and a repeated item counts once. With an empty benchmark all rows are clean.
    """

    def verdict(found: Column) -> Column:
        overlaps = coalesce(found["overlaps"], array())
        return make_struct(contaminated=found.isNotNull(), overlaps=overlaps)

    return join_findings(docs, _find_overlaps(docs, benchmark, scheme), verdict)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, scheme: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """The rows in which `find_contamination` finds nothing, unchanged."""
    name = temp_column_name()
    found = _find_overlaps(docs, benchmark, scheme)
    marked = join_findings(docs, found, lambda it: make_struct(**{name: it.isNull()}))
    return marked.filter(name).drop(name)
