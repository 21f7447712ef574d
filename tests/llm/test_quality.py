"""Test quality metrics against a pure Python reference, and line rules on synthetic pages."""

import re
from collections import Counter

from floodgauge.llm import queries
from floodgauge.llm.quality import LINE_RULES, assess_quality, filter_by_quality
from tests.llm.corpus import (
    create_documents_df,
    to_sorted_tuples,
    make_edge_case_rows,
    generate_random_text,
    add_conflicting_columns,
    words_of,
)
from tests.support.plans import get_executed_plan

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)
LINE_CASES = {
    "A plain sentence.": None,
    "“Is it quoted?”  \r": None,
    "这是一个句子。": None,
    "": None,
    "It costs $5 & up.": None,
    "The first sentence ends here. The second one was cut off before it could reach its": None,
    "A long paragraph may well discuss the privacy policy. " * 5: None,
    "The pantry houses cookies and jam.": None,
    "The album stayed unreleased under that name.": None,
    "Home | News | Sport | Contact": "navigation",
    "Start » Garden » Tools": "navigation",
    "[Read more]": "navigation",
    "© 2031 Example Ltd.": "boilerplate",
    "Example© 2031.": "boilerplate",
    "This site USES COOKIES.": "boilerplate",
    "A heading without a mark": "punctuation",
    "BUY!! NOW!! CHEAP!! TODAY!!": "punctuation",
    "Win### big$$$ now***.": "punctuation",
}


def brute_force_quality_metrics(doc_id, text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    starts = [i for i, trigram in enumerate(trigrams) if counts[trigram] > 1]
    n_repeat_words = len({start + offset for start in starts for offset in range(3)})
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        n_repeat_words,
        base_failed,
    )


def test_base_metrics_on_boundary_values_and_edge_case_rows(spark):
    passage = generate_random_text(15, "half")
    texts = [
        generate_random_text(49, 1),
        generate_random_text(50, 1),
        *(f"{passage} {generate_random_text(n, 2)} {passage}" for n in (29, 30)),
    ]
    texts += ["a a a", "a a a a", "x\n \nx\n \nx\r\n x\n", "<#*$%&|>", "loop " * 50_000]
    # "plumless" and "buckeroo" collide under CRC-32, so their trigrams must be compared by value.
    texts += [
        "a plumless b a buckeroo b",
        "a plumless b a buckeroo b a plumless b",
        "a",
        "a a",
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    assessed_df = assess_quality(
        add_conflicting_columns(create_documents_df(spark, rows))
    )
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(assessed_df))
    results = assessed_df.select(*BASE_COLUMNS, "kept").collect()
    assert to_sorted_tuples(row[:-1] for row in results) == to_sorted_tuples(
        brute_force_quality_metrics(*row) for row in rows
    )
    assert not any(row.kept and row.base_failed for row in results)


def test_lines_are_flagged_by_expected_rule(spark):
    results = assess_quality(
        create_documents_df(spark, enumerate(LINE_CASES))
    ).collect()
    failed_rule_by_line = {
        row.text: next((rule for rule in LINE_RULES if row[f"n_{rule}_lines"]), None)
        for row in results
    }
    assert failed_rule_by_line == LINE_CASES


def test_removes_flagged_lines_and_drops_documents_over_removal_threshold(spark):
    body = generate_random_text(200, "body")[:699] + "."
    rows = [
        (1, f"Home | News | Sport\n{body}\n\nAll rights reserved.\nThe end."),
        (2, f"{body}\n{'x' * 299}"),
        (3, f"{body}\n{'x' * 300}"),
        (4, None),
    ]
    docs_df = add_conflicting_columns(create_documents_df(spark, rows))
    filtered_df = filter_by_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    expected = [(1, f"{body}\n\nThe end.", "extra"), (2, body, "extra")]
    assert to_sorted_tuples(filtered_df.select("doc_id", "text", "kept")) == expected
    assert filter_by_quality(docs_df.limit(0)).collect() == []


def test_recorded_documents(spark, recorded):
    results = queries.quality_verdicts(spark, recorded).collect()
    rows = queries.read_table(spark, recorded).select("doc_id", "text").collect()
    actual = [[row[name] for name in BASE_COLUMNS] for row in results]
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        brute_force_quality_metrics(*row) for row in rows
    )

    labels_df = queries.read_table(spark, recorded, "labels")
    labels = dict(labels_df.select("doc_id", "quality").collect())
    eval_rows = [row for row in results if row.doc_id in labels and not row.base_failed]
    assert sum(row.kept == bool(labels[row.doc_id]) for row in eval_rows) >= 0.97 * len(
        eval_rows
    )
