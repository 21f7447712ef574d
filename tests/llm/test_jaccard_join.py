"""Test near-duplicate grouping against a brute-force comparison of all pairs."""

import random
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from floodgauge.llm import queries
from floodgauge.llm.jaccard_join import drop_near_duplicates, near_duplicate_groups
from floodgauge.llm.prefix_signatures import PrefixScheme
from tests.llm.corpus import (
    create_documents_df,
    to_sorted_tuples,
    make_edge_case_rows,
    generate_random_text,
    add_conflicting_columns,
    words_of,
)


def get_shingles(text, width):
    words = [word.encode().lower() for word in words_of(text)]
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return {b" ".join(words[i : i + width]) for i in starts}


def brute_force_jaccard_join(rows, width=5, threshold_percent=80):
    shingle_sets = [get_shingles(text, width) for _, text in rows]
    groups = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            for member in (merged := groups[a] | groups[b]):
                groups[member] = merged
    for (doc_id, _), shingles, group in zip(rows, shingle_sets, groups):
        ids = [rows[member][0] for member in group if rows[member][0] is not None]
        yield doc_id, len(shingles), min(ids, default=None)


def generate_near_duplicates(text, count, seed):
    """Return the text and its variants, each replacing one or two words of an earlier one."""
    rng = random.Random(seed)
    variants = [text.split()]
    while len(variants) < count:
        variants.append(list(rng.choice(variants)))
        for i in rng.sample(range(len(variants[0])), rng.randint(1, 2)):
            variants[-1][i] = f"v{rng.randrange(3)}"
    return map(" ".join, variants)


@settings(deadline=None, max_examples=300)
@given(st.integers(1, 150), st.integers(30, 100), st.randoms(use_true_random=True))
def test_similar_sets_share_a_signature_with_sufficient_overlap_bound(
    overlap, threshold_percent, rng
):
    num_unshared = overlap * 100 // threshold_percent - overlap
    num_left_only = rng.randint(0, num_unshared)
    frequencies = rng.choices([2, 3, 3, 9, 9, 9], k=overlap + num_unshared)
    tokens = [(frequency, rng.getrandbits(63)) for frequency in frequencies]
    if rng.random() < 0.5:
        tokens.sort(reverse=True)
    scheme = PrefixScheme(threshold_percent, (2, 4))
    signature_sets = []
    for unshared_tokens in (
        tokens[overlap : overlap + num_left_only],
        tokens[overlap + num_left_only :],
    ):
        frequencies, values = zip(*sorted(tokens[:overlap] + unshared_tokens))
        signatures = scheme.signatures(len(values), values, frequencies)
        signature_sets.append(
            {
                signature
                for signature, max_overlap in signatures
                if max_overlap >= overlap
            }
        )
    assert signature_sets[0] & signature_sets[1]


def test_single_shared_frequent_token_yields_no_candidate_pair():
    def get_signatures(frequency, seed):
        tokens = [12345, *random.Random(seed).sample(range(2**40), 99)]
        return dict(
            PrefixScheme(80, (64,)).signatures(100, tokens, [frequency] * 100)
        ).keys()

    assert get_signatures(2, "a") & get_signatures(2, "b")
    assert not get_signatures(1000, "a") & get_signatures(1000, "b")


@pytest.fixture(scope="module")
def rows():
    boundary_words = generate_random_text(44, "border").split()
    texts = [
        *generate_near_duplicates(generate_random_text(60, "hot"), 150, 1),
        *[generate_random_text(30, "copy")] * 40,
        " ".join(boundary_words),
        " ".join(boundary_words[:36]),
        " ".join(boundary_words[9:]),
        *("Ab c", "aB\n C", "ab c d", "É", "é", "a a a a a", "a a a a a a a"),
        generate_random_text(60, "nameless") + " more",
        generate_random_text(60_000, "long") + " more",
    ]
    return [*enumerate(texts), *make_edge_case_rows()]


def test_matches_brute_force_on_clusters_and_edge_cases_with_small_classes_and_tiles(
    strained, rows
):
    docs = add_conflicting_columns(create_documents_df(strained, rows))
    result = near_duplicate_groups(docs, class_limits=(3, 20), tile_nodes=12)
    assert to_sorted_tuples(result) == to_sorted_tuples(brute_force_jaccard_join(rows))


def test_matches_brute_force_with_only_frequent_tokens_and_custom_threshold(spark):
    rows = [(i, generate_random_text(5 + i % 25, i, 40)) for i in range(200)]
    result = near_duplicate_groups(
        create_documents_df(spark, rows), shingle_words=1, percent=55
    )
    assert to_sorted_tuples(result) == to_sorted_tuples(
        brute_force_jaccard_join(rows, 1, 55)
    )


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_random_text(80, "kept")
    other_text = generate_random_text(80, "other")
    rows = [
        (5, text),
        (3, text + " x"),
        (3, text + " x"),
        (None, text),
        (7, ""),
        (8, ""),
    ]
    rows += [(9, None), (None, other_text), (None, other_text + " y")]
    docs = add_conflicting_columns(create_documents_df(spark, rows))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert to_sorted_tuples(deduplicated.select("doc_id")) == [
        (3,),
        (7,),
        (8,),
        (9,),
        (None,),
    ]


def test_empty_table(spark):
    assert near_duplicate_groups(create_documents_df(spark, [])).collect() == []


def test_matches_brute_force_on_recorded_documents(spark, recorded):
    rows = queries.read_table(spark, recorded).select("doc_id", "text").collect()
    assert to_sorted_tuples(
        queries.jaccard_groups(spark, recorded)
    ) == to_sorted_tuples(brute_force_jaccard_join(rows))
