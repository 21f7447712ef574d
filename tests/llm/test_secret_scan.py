"""Test secret spans against reference regexes and check the power of the randomness tests.

All credentials in this module are synthetic.
"""

import hashlib
import random
import re
from statistics import NormalDist

import pytest
from pyspark.sql.functions import lit

from floodgauge.llm import queries
from floodgauge.llm.randomness import (
    ENCODINGS,
    chi_squared_tail,
    normal_tail,
    benjamini_hochberg_rejections,
)
from floodgauge.llm.secret_scan import find_secrets
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    add_conflicting_columns,
)
from tests.support.plans import get_executed_plan

KEYWORD_PATTERN = r"(?ai)(password|passwd|secret|token|api_?key)"
SECRET_PATTERNS = {
    "assign": (rf"""{KEYWORD_PATTERN}["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}
NON_SECRET_STRINGS = (
    "AbstractSingletonProxyFactoryBeanDefinition",
    "getElementsByClassNameOrReturnEmptyList",
    "donaudampfschifffahrtsgesellschaft",
    "/usr/local/share/applications/mimeinfo",
    "how-to-grow-tomatoes-in-10-easy-steps",
    "0123456789abcdef0123456789abcdef0123456789abcdef",
    "deadbeefdeadbeefdeadbeefdeadbeef00",
    "1" + "0" * 40,
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
    "Ab1Ab1Ab1Ab1Ab1Ab1Ab1Ab1Ab1",
)


def brute_force_secret_spans(text):
    spans = [
        (*match.span(), kind)
        for kind, (pattern, group, min_length) in SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[0])


def test_detects_known_patterns_in_random_texts_and_edge_case_rows(spark):
    rng = random.Random(1)
    parts = [
        "token",
        "PassWord",
        "api_key",
        "ſecret",
        ":",
        "=",
        " ",
        '"',
        "😀",
        "\n",
        "AKIA",
    ]
    parts += ["secret = '", "Token:", "0123abcd", "QRSTUVW", "AKIA1234567", "x.y-z"]
    texts = ["".join(rng.choices(parts, k=60)) for _ in range(300)]
    texts += [
        "token: password: abcdefghijklmnop",
        "f" * 15,
        "f" * 16,
        "é 0123456789abcdef" * 5000,
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    scanned_df = find_secrets(add_conflicting_columns(create_documents_df(spark, rows)))
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(scanned_df))
    results = scanned_df.collect()
    assert len(results) == len(rows)
    assert {span.kind for row in results for span in row.secrets} >= set(
        SECRET_PATTERNS
    )
    for row in results:
        assert [
            span[:3] for span in row.secrets if span.kind != "random"
        ] == brute_force_secret_spans(row.text)


def test_assignment_span_starts_at_keyword(spark, tmp_path):
    cases = [
        ("😀 PassWord = 'made-up-word' end", (1, 0, 0), "assign:2:26"),
        ("password = 'made-up-pin'", (0, 0, 0), ""),
        ("token=" + "f" * 16, (1, 0, 1), "assign:0:22,hex:6:22"),
        ('"api_key": "AKIA' + "A" * 14, (1, 1, 0), "assign:1:30,access:12:30"),
        (
            "token=x secret:made-up-word passwd=made-up-word",
            (2, 0, 0),
            "assign:8:27,assign:28:47",
        ),
        (None, (0, 0, 0), ""),
    ]
    docs_df = create_documents_df(spark, enumerate(text for text, *_ in cases))
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    results = queries.secret_spans(spark, str(tmp_path)).orderBy("doc_id").collect()
    for row, (_, counts, spans) in zip(results, cases, strict=True):
        assert (row.n_assign, row.n_access, row.n_hex) == counts
        assert row.spans == spans
        assert row.base_sha256 == hashlib.sha256(spans.encode()).hexdigest()


def test_span_includes_value_start_offset(spark):
    text = "😀 Token : '" + "f" * 16 + "' end"
    spans = find_secrets(create_documents_df(spark, [(1, text)])).first().secrets
    assert [span.kind for span in spans] == ["assign", "hex"]
    assert [text[span.value_start : span.end] for span in spans] == ["f" * 16] * 2


def test_detects_random_keys_and_ignores_non_random_tokens(spark):
    rng = random.Random(2)
    expected = {
        "".join(rng.choices(alphabet, k=length)): encoding
        for encoding, alphabet in ENCODINGS.items()
        for length in range(26, 86)
    }
    docs_df = create_documents_df(
        spark,
        enumerate(f"😀 {token} end" for token in [*expected, *NON_SECRET_STRINGS]),
    )
    detected = {
        row.text[span.start : span.end]: span.encoding
        for row in find_secrets(docs_df).collect()
        for span in row.secrets
        if span.kind == "random"
    }
    assert detected.keys() <= expected.keys()
    assert len(detected) >= 0.97 * len(expected)
    assert sum(
        expected[key] == encoding for key, encoding in detected.items()
    ) >= 0.9 * len(detected)


def test_tail_probabilities_match_reference_values(spark):
    z_scores = [-3.0, -0.5, 0.0, 1.0, 1.96, 4.0]
    tails = [normal_tail(lit(z)) for z in z_scores]
    tails += [
        chi_squared_tail(lit(24.996), lit(15)),
        chi_squared_tail(lit(9.21), lit(2)),
    ]
    expected = [*(1 - NormalDist().cdf(z) for z in z_scores), 0.05, 0.01]
    assert list(spark.range(1).select(tails).first()) == pytest.approx(
        expected, rel=0.03
    )


def test_benjamini_hochberg_applies_step_up_rule_and_weights(spark):
    cases = [
        ([0.04, 0.03, 0.05], [1, 1, 1], [True, True, True]),
        ([0.02, 0.5, 0.001, 0.04], [1, 1, 1, 1], [True, False, True, False]),
        ([0.04, 0.04], [90, 10], [True, False]),
    ]
    columns = [
        benjamini_hochberg_rejections(lit(p_values), lit(weights), 0.0501)
        for p_values, weights, _ in cases
    ]
    assert list(spark.range(1).select(columns).first()) == [
        expected for *_, expected in cases
    ]


def test_empty_table(spark):
    assert find_secrets(create_documents_df(spark, [])).collect() == []


def test_recorded_documents(spark, recorded):
    texts = dict(queries.read_table(spark, recorded).select("doc_id", "text").collect())
    results = queries.secret_spans(spark, recorded).collect()
    assert len(results) == len(texts) and any(row.n_random for row in results)
    for row in results:
        spans = [
            f"{kind}:{start}:{end}"
            for start, end, kind in brute_force_secret_spans(texts[row.doc_id])
        ]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert row.n_assign + row.n_access + row.n_hex == len(spans)
        assert set(spans) <= set(row.spans.split(","))
