"""Test the corpus pipeline end to end. All texts and the email address are synthetic."""

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from floodgauge.llm.personal_data import KEY_SETTING
from floodgauge.llm.sentence_pieces import decode_pieces
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_random_text,
    add_conflicting_columns,
)
from tests.support.running import run_concurrently

BENCHMARK_TEXT = generate_random_text(30, "item")
EMAIL_ADDRESS = "jo.bloggs@example.org"
TEXTS = {
    1: f"{generate_random_text(100, 'clean')}.",
    2: f"Home | News | Sport\n{generate_random_text(100, 'menu')}.",
    3: "spam " * 100,
    4: f"{generate_random_text(100, 'clean')} again.",
    5: f"{generate_random_text(50, 'leak')} {BENCHMARK_TEXT}.",
    6: f"{generate_random_text(100, 'private')} {EMAIL_ADDRESS}.",
    7: None,
}


@pytest.fixture(scope="module")
def session(spark):
    session_with_key = spark.newSession()
    session_with_key.conf.set(KEY_SETTING, "key")
    return session_with_key


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("corpus")
    create_documents_df(spark, TEXTS.items()).write.parquet(f"{root}/documents.parquet")
    create_documents_df(spark, [(1, BENCHMARK_TEXT)]).toDF(
        "item_id", "text"
    ).write.parquet(f"{root}/benchmark.parquet")
    return str(root)


def test_pipeline_applies_every_stage(session, folder):
    results = decode_pieces(corpus_pipeline.run(session, folder)).collect()
    texts = {row.doc_id: row.text for row in results}
    assert all(row.n_tokens == len(row.ids) for row in results)
    assert sorted(texts) == [1, 2, 6]
    assert (texts[1], texts[2]) == (TEXTS[1], TEXTS[2].partition("\n")[2])
    assert texts[6].startswith(generate_random_text(100, "private"))
    assert "@" in texts[6] and EMAIL_ADDRESS not in texts[6]


def test_every_stage_handles_edge_case_rows_and_empty_input(session, folder):
    rows = [(doc_id, text and f"{text}.") for doc_id, text in make_edge_case_rows()]
    docs_df = add_conflicting_columns(create_documents_df(session, rows)).withColumn(
        "n_chars", lit(None).cast("long")
    )
    docs_df = docs_df.withColumn("lang", lit(None).cast("string"))
    stages = dict(corpus_pipeline.STAGES)
    expected_counts = dict.fromkeys(stages, len(rows))
    expected_counts |= {"quality_rules": 8, "jaccard_join": len(rows) - 1}

    def check_stage(case):
        name, is_empty = case
        result_df = stages[name](
            session, docs_df.limit(0) if is_empty else docs_df, folder
        )
        assert len(result_df.collect()) == (
            0 if is_empty else expected_counts[name]
        ), name
        assert name == "sentencepiece" or result_df.dtypes == docs_df.dtypes, name

    cases = [(name, is_empty) for name in stages for is_empty in (False, True)]
    for future in run_concurrently(check_stage, cases).values():
        future.result()
