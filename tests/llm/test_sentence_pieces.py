"""Test chunked tokenisation against SentencePiece encoding of the full text."""

import hashlib
import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from floodgauge.llm import queries
from floodgauge.llm.sentence_pieces import DEFAULT_MODEL, decode_pieces, encode_pieces
from floodgauge.sources.workspace import create_local_dataframe
from tests.llm.corpus import (
    create_documents_df,
    to_sorted_tuples,
    make_edge_case_rows,
    add_conflicting_columns,
)


@pytest.fixture(scope="module")
def library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    return SentencePieceProcessor(model_file=path)


def test_whitespace_rare_characters_and_edge_case_rows_across_batches(
    strained, library
):
    rng = random.Random(1)
    parts = [
        " ",
        "  ",
        " " * 17,
        "▁",
        "\n",
        "\r",
        "\r\n",
        "\t",
        ";",
        "{",
        "the",
        "ing",
        "12",
    ]
    parts += [
        "é",
        "e\u0301",
        "ﬁ",
        "\u00a0",
        "\ufeff",
        "\ufffd",
        "\x00",
        "漢字",
        "🫎",
        "<s>",
        "<0x0A>",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(600)]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    encoded_df = encode_pieces(
        add_conflicting_columns(create_documents_df(strained, rows)), lot_bytes=2000
    )
    ids_per_doc = [library.encode(text or "", add_eos=True) for _, text in rows]
    expected = [
        (doc_id, token_ids, library.decode(token_ids))
        for (doc_id, _), token_ids in zip(rows, ids_per_doc)
    ]
    assert to_sorted_tuples(decode_pieces(encoded_df)) == to_sorted_tuples(expected)


def test_null_and_empty_texts_without_eos_token(spark):
    encoded_df = encode_pieces(
        create_documents_df(spark, [(1, None), (2, "")]), add_end=False, decode=True
    )
    assert to_sorted_tuples(encoded_df) == [(1, [], ""), (2, [], "")]


def test_empty_table_and_null_ids(spark):
    assert decode_pieces(encode_pieces(create_documents_df(spark, []))).collect() == []
    encoded_df = create_local_dataframe(
        spark, [(None, "old"), ([], "old")], "ids array<int>, text string"
    )
    assert to_sorted_tuples(decode_pieces(encoded_df)) == [(None, None), ([], "")]


def test_rejects_model_with_piece_spanning_whitespace(spark, library, tmp_path):
    # The model is deliberately corrupted for this test.
    corrupted_proto = library.serialized_model_proto().replace(
        "▁without".encode(), "with▁out".encode()
    )
    (tmp_path / "altered.model").write_bytes(corrupted_proto)
    with pytest.raises(ValueError, match="cross white space"):
        encode_pieces(create_documents_df(spark, []), str(tmp_path / "altered.model"))


def test_recorded_documents(spark, recorded, library):
    def get_token_count_and_digests(token_ids):
        hash_inputs = (" ".join(map(str, token_ids)), library.decode(token_ids))
        return len(token_ids), *(
            hashlib.sha256(text.encode()).hexdigest() for text in hash_inputs
        )

    rows = queries.read_table(spark, recorded).collect()
    expected = [
        (
            row.doc_id,
            *get_token_count_and_digests(library.encode(row.text, add_eos=True)),
        )
        for row in rows
    ]
    assert to_sorted_tuples(
        queries.piece_round_trip(spark, recorded)
    ) == to_sorted_tuples(expected)
