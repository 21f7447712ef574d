"""Test benchmark contamination detection against a brute-force comparison at every alignment."""

import random
import re

import pytest

from floodgauge.llm import queries
from floodgauge.llm.decontamination import (
    SpacedSeeds,
    drop_contaminated,
    find_contamination,
)
from floodgauge.sources.workspace import create_local_dataframe
from tests.llm.corpus import (
    create_documents_df,
    to_sorted_tuples,
    make_edge_case_rows,
    generate_random_text,
    add_conflicting_columns,
)


def create_benchmark_df(spark, items):
    return create_local_dataframe(spark, items, "item_id long, text string")


def tokens(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def overlaps(doc_words, item_words):
    """Return whether at least 13 of 16 consecutive words match at some alignment."""
    shared_positions = [i for i, word in enumerate(doc_words) if word in item_words]
    offsets = {i - j for i in shared_positions for j in range(len(item_words))}
    for offset in offsets:
        matches = [
            0 <= i < len(doc_words) and doc_words[i] == word
            for i, word in enumerate(item_words, offset)
        ]
        if any(sum(matches[i : i + 16]) >= 13 for i in range(len(item_words))):
            return True
    return False


def substitute_words(text, count, rng):
    words = text.split()
    for i in rng.sample(range(len(words)), count):
        words[i] = "changed"
    return " ".join(words)


def test_matches_brute_force_on_substitutions_partial_copies_and_edge_cases(strained):
    rng = random.Random(1)
    items = [(i, generate_random_text(16 + 6 * i, ("item", i))) for i in range(5)]
    rows = [
        *make_edge_case_rows(),
        (8000, f"{generate_random_text(60_000, 'before')} {items[0][1]}"),
        (None, items[1][1]),
    ]
    for i in range(300):
        excerpt = " ".join(
            rng.choice(items)[1].split()[rng.randrange(4) :][: rng.randint(12, 24)]
        )
        leaked_text = substitute_words(excerpt, rng.randrange(7), rng)
        rows.append(
            (
                i,
                f"{generate_random_text(i % 3, i)} {leaked_text} {generate_random_text(i % 4, -i)}",
            )
        )
    expected = [
        (
            doc_id,
            [
                item_id
                for item_id, item in items
                if overlaps(tokens(text), tokens(item))
            ],
        )
        for doc_id, text in rows
    ]
    assert 50 < sum(bool(ids) for _, ids in expected) < 250

    benchmark = add_conflicting_columns(
        create_benchmark_df(strained, [*items, items[0], (7, None), (None, "")])
    )
    result = find_contamination(
        add_conflicting_columns(create_documents_df(strained, rows)), benchmark
    ).collect()
    actual = [
        (row.doc_id, sorted({overlap.item_id for overlap in row.overlaps}))
        for row in result
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)
    assert all(
        row.contaminated == bool(row.overlaps) and row.words == "extra"
        for row in result
    )


def test_reports_spans_ignoring_case_and_punctuation_and_handles_short_items(spark):
    items = [
        (1, generate_random_text(20, "item")),
        (None, "What is the capital of Ruritania?"),
        (3, "Too short."),
    ]
    words = items[0][1].split()
    words[9] = "other"
    rows = [
        (1, f"a b c {', '.join(words).upper()} d"),
        (2, "Quiz: what is the capital\nof RURITANIA"),
        (3, "What is the capital of France? Too short."),
    ]
    result = find_contamination(
        create_documents_df(spark, rows), create_benchmark_df(spark, items)
    ).orderBy("doc_id")
    spans = [list(map(tuple, row.overlaps)) for row in result.collect()]
    assert spans == [[(3, 23, 19, 1)], [(1, 7, 6, None)], []]


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss"):
        SpacedSeeds(masks=("111111",))


def test_empty_tables(spark):
    docs = create_documents_df(spark, [(1, "some text"), (1, "some text"), (2, None)])
    assert to_sorted_tuples(
        drop_contaminated(docs, create_benchmark_df(spark, []))
    ) == to_sorted_tuples(docs)
    assert (
        find_contamination(
            docs.limit(0),
            create_benchmark_df(spark, [(1, generate_random_text(20, 1))]),
        ).collect()
        == []
    )


def test_contamination_in_recorded_documents_is_bounded_by_ngram_overlap(
    spark, recorded
):
    def get_ngrams(text, n):
        words = tokens(text)
        return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)}

    def get_overlapping_doc_ids(n):
        benchmark_ngrams = {
            ngram for item in items for ngram in get_ngrams(item.text, n)
        }
        return {
            row.doc_id for row in rows if get_ngrams(row.text, n) & benchmark_ngrams
        }

    rows = queries.read_table(spark, recorded).collect()
    items = queries.read_table(spark, recorded, "benchmark").collect()
    result = queries.benchmark_contamination(spark, recorded).collect()
    assert len(result) == len(rows)
    assert (
        set()
        < get_overlapping_doc_ids(13)
        <= {row.doc_id for row in result if row.contaminated}
        <= get_overlapping_doc_ids(8)
    )
