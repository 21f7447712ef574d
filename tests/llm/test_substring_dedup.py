"""Test substring deduplication against a brute-force count of word n-grams."""

import hashlib
from collections import Counter

import pytest

from floodgauge.llm import queries
from floodgauge.llm.substring_dedup import remove_repeats
from tests.llm.corpus import (
    create_documents_df,
    to_sorted_tuples,
    make_edge_case_rows,
    generate_random_text,
    add_conflicting_columns,
    words_of,
)


def brute_force_substring_dedup(rows, width):
    """Yield each document's ID, original word count and words remaining after deduplication."""
    tokenised_docs = [(doc_id, words_of(text)) for doc_id, text in rows]
    ngrams_per_doc = [
        [" ".join(words[i : i + width]) for i in range(len(words) - width + 1)]
        for _, words in tokenised_docs
    ]
    counts = Counter(ngram for ngrams in ngrams_per_doc for ngram in ngrams)
    for (doc_id, words), ngrams in zip(tokenised_docs, ngrams_per_doc):
        removed_indices = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(width)
        }
        yield doc_id, len(words), [
            word for i, word in enumerate(words) if i not in removed_indices
        ]


def assert_matches_brute_force(docs_df, rows, width):
    results = remove_repeats(docs_df, width).collect()
    actual = [(row.doc_id, row.n_words, words_of(row.text)) for row in results]
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        brute_force_substring_dedup(rows, width)
    )
    assert all(
        row.n_removed == row.n_words - len(words_of(row.text)) for row in results
    )
    return results


def test_duplicates_at_every_alignment_and_edge_case_rows(strained):
    rows = make_edge_case_rows()
    for length in (34, 35, 36):
        for offset in range(19):
            passage = generate_random_text(length, (length, offset))
            for prefix_length in (offset, 7):
                text = f"{generate_random_text(prefix_length, len(rows))} {passage} {generate_random_text(3, -len(rows))}"
                rows.append((len(rows), text))
    shared_passage = generate_random_text(40, "common")
    rows += [
        (1000 + i, f"{generate_random_text(i % 23, i / 7)} {shared_passage}")
        for i in range(150)
    ]
    rows += [
        (2000, "echo " * 36),
        (2001, "lone " * 35),
        (2002, f"{generate_random_text(35, 'own')} and " * 2),
    ]
    results = assert_matches_brute_force(
        add_conflicting_columns(create_documents_df(strained, rows)), rows, 35
    )
    assert {row.route for row in results} == {"extra"}
    assert {row.doc_id: row.text for row in results}.items() >= set(
        make_edge_case_rows()[:6]
    )


@pytest.mark.parametrize("width", [1, 8, 11])
def test_random_duplicates_with_small_vocabulary(spark, width):
    rows = [
        (i, generate_random_text(i, i, 1000 if width == 1 else 3)) for i in range(60)
    ]
    assert_matches_brute_force(create_documents_df(spark, rows), rows, width)


def test_removes_maximal_spans_and_preserves_remaining_whitespace(spark):
    rows = [(1, "  one\n\na b c d e\ttwo  three\n"), (2, "a b\nc d x b c d e")]
    results = (
        remove_repeats(create_documents_df(spark, rows), 3).orderBy("doc_id").collect()
    )
    assert [row.text for row in results] == ["  one\n\ntwo  three\n", "x "]
    assert [list(map(tuple, row.repeats)) for row in results] == [
        [(1, 6)],
        [(0, 4), (5, 9)],
    ]


def test_empty_table(spark):
    assert remove_repeats(create_documents_df(spark, [])).collect() == []


def test_recorded_documents(spark, recorded):
    rows = queries.read_table(spark, recorded).select("doc_id", "text").collect()
    expected = [
        (
            doc_id,
            num_words,
            num_words - len(remaining_words),
            hashlib.sha256(" ".join(remaining_words).encode()).hexdigest(),
        )
        for doc_id, num_words, remaining_words in brute_force_substring_dedup(rows, 35)
    ]
    assert to_sorted_tuples(
        queries.substring_dedup(spark, recorded)
    ) == to_sorted_tuples(expected)
