"""SentencePiece encoding and decoding. Encoding uses a lookup table of deduplicated chunks.

A chunk is a word plus its leading space markers. No piece spans a word and the whitespace after
it, so a text's token ids are the concatenation of its chunks' token ids.

1. Texts are grouped into blocks, identified by the `lot` column. Each block is dictionary-encoded
   into its distinct chunks and a layout that records which chunk is at each position.
2. The chunks of all blocks are shuffled into hash buckets, where each distinct chunk in the corpus
   is tokenised once. Even the most frequent word is sent only once per block.
3. The token ids are shuffled back to their blocks and joined with the layouts by position.

Chunks, layouts and token ids are sent as compressed arrays, so the two shuffles combined are
smaller than the input text.
"""

import os
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import batched, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from sentencepiece import SentencePieceProcessor

from floodgauge.llm.frames import materialise
from floodgauge.llm.probing import bucket_count, group_by_bucket, run_bounds
from floodgauge.llm.words import (
    BATCH_BYTES,
    lengths_to_offsets,
    to_list_array,
    hash_strings,
    rebatch_by_text_bytes,
)
from floodgauge.sources.workspace import create_scratch_folder

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARKER = "▁"

BLOCK_BYTES = 32 * 1024 * 1024
TEXT_BYTES_PER_BUCKET = 32 * 1024 * 1024

# Sentinel bucket for a block's layout, separate from the hash buckets of its chunks.
_LAYOUT_BUCKET = -1
_MESSAGE_SCHEMA = "lot long, bucket int, doc_ids array<long>, arrays array<binary>"
_MESSAGE_ARROW_TYPES = {
    "lot": pa.int64(),
    "bucket": pa.int32(),
    "doc_ids": pa.list_(pa.int64()),
    "arrays": pa.list_(pa.binary()),
}
# This byte never occurs in UTF-8.
_CHUNK_SEPARATOR = b"\xff"
_CHUNKS_PER_BATCH = 50_000

Batches = Iterator[pa.RecordBatch]


def _read_model_bytes(model_path: str | None) -> bytes:
    return Path(
        model_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    ).read_bytes()


def _require_separable(model: SentencePieceProcessor) -> None:
    """Raise ValueError if encoding chunk by chunk could differ from encoding the whole text."""
    pieces = model.id_to_piece(list(range(model.get_piece_size())))
    if any(
        SPACE_MARKER in piece.lstrip(SPACE_MARKER) or "\n" in piece for piece in pieces
    ):
        raise ValueError("the model has pieces that cross white space")
    sample = " Á  ﬁ\t\n "
    preserves_text = model.normalize(sample) == SPACE_MARKER + sample.replace(
        " ", SPACE_MARKER
    )
    if not preserves_text or not model.is_byte(model.encode("\n")[-1]):
        raise ValueError(
            "the model must keep text as it is, add a marker and fall back to bytes"
        )


def _compress_ints(numbers: np.ndarray) -> bytes:
    """Compress int32 values as byte planes, since the high bytes are nearly all zero."""
    planes = np.ascontiguousarray(numbers, "<i4").view(np.uint8).reshape(-1, 4).T
    return zstandard.compress(planes.tobytes(), 1)


def _decompress_ints(squeezed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(squeezed), np.uint8).reshape(4, -1)
    return np.stack(planes, axis=1).view("<i4").ravel()


def _rank_by_frequency(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the distinct values by descending frequency, each input's rank, and how many values repeat."""
    counts = np.bincount(numbers)
    order = np.argsort(-counts, kind="stable")
    ranks = np.argsort(order).astype(np.int32)
    return (
        order[: np.count_nonzero(counts)],
        ranks[numbers],
        np.count_nonzero(counts > 1),
    )


def _to_message_batch(messages: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(messages, pa.schema(_MESSAGE_ARROW_TYPES))


class _ChunkedDocs(NamedTuple):
    """A batch's chunks in document order (markers replaced by spaces) and per-document chunk counts."""

    doc_ids: list[int | None]
    chunks: pa.DictionaryArray
    counts: np.ndarray


def _split_into_chunks(batch: pa.RecordBatch) -> _ChunkedDocs:
    """Split texts before each run of spaces and before each newline, which no piece contains."""
    texts = pc.replace_substring(batch["text"].fill_null(""), SPACE_MARKER, " ").cast(
        pa.string()
    )
    prefixed = pc.binary_join_element_wise(
        pc.if_else(pc.equal(texts, ""), "", " "), texts, ""
    )
    text_offsets = lengths_to_offsets(pc.binary_length(prefixed).to_numpy())
    buffer = prefixed.buffers()[2]
    data = np.frombuffer(buffer, np.uint8, text_offsets[-1])
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = (data[1:] == ord(" ")) & (data[:-1] != ord(" ")) | (
        data[1:] == ord("\n")
    )
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    chunks = pa.Array.from_buffers(
        pa.binary(), len(chunk_offsets) - 1, [None, pa.py_buffer(chunk_offsets), buffer]
    )
    counts = np.diff(np.searchsorted(chunk_offsets, text_offsets.astype(np.int32)))
    return _ChunkedDocs(batch["doc_id"].to_pylist(), chunks.dictionary_encode(), counts)


def _build_block_messages(
    parts: Sequence[_ChunkedDocs], block_id: int, buckets: int
) -> pa.RecordBatch:
    """Build a block's layout message and one encoding request per non-empty bucket.

    Chunks that occur only once are listed in text order, so the layout stores 0 for all of them.
    """
    chunks = (
        pa.chunked_array([part.chunks for part in parts])
        .unify_dictionaries()
        .combine_chunks()
    )
    by_frequency, ranks, n_repeated = _rank_by_frequency(chunks.indices.to_numpy())
    distinct_chunks = chunks.dictionary.take(by_frequency)
    bucket_ids = (hash_strings(distinct_chunks) % buckets).astype(np.int32)
    counts = np.concatenate([part.counts for part in parts])
    layout = [counts, (ranks + 1) * (ranks < n_repeated), bucket_ids]
    doc_ids = [doc_id for part in parts for doc_id in part.doc_ids]
    messages = [
        {
            "bucket": _LAYOUT_BUCKET,
            "doc_ids": doc_ids,
            "arrays": list(map(_compress_ints, layout)),
        }
    ]
    order = np.argsort(bucket_ids, kind="stable")
    bucket_offsets = run_bounds(bucket_ids[order])
    payloads = pc.binary_join(
        to_list_array(bucket_offsets, distinct_chunks.take(order)), _CHUNK_SEPARATOR
    )
    for bucket, payload in zip(
        bucket_ids[order[bucket_offsets[:-1]]], payloads.to_pylist()
    ):
        messages.append({"bucket": bucket, "arrays": [zstandard.compress(payload)]})
    return _to_message_batch([{"lot": block_id} | message for message in messages])


def _split_into_blocks(batches: Batches, buckets: int, lot_bytes: int) -> Batches:
    first_block_id = TaskContext.get().partitionId() << 32
    parts_per_block = max(lot_bytes // BATCH_BYTES, 2)
    parts = map(
        _split_into_chunks,
        rebatch_by_text_bytes(batches, max(lot_bytes // parts_per_block, 1)),
    )
    for block_id, block_parts in enumerate(
        batched(parts, parts_per_block), first_block_id
    ):
        yield _build_block_messages(block_parts, block_id, buckets)


def _encode_chunks(chunks: pa.Array, model: SentencePieceProcessor) -> pa.ListArray:
    """Encode each chunk, prepending a newline to absorb the model's dummy prefix marker."""
    prefix_length, parts = len(model.encode("\n")), []
    for start in range(0, len(chunks), _CHUNKS_PER_BATCH):
        texts = chunks.slice(start, _CHUNKS_PER_BATCH).cast(pa.string()).to_pylist()
        ids = model.encode(["\n" + text for text in texts], num_threads=1)
        parts.append(pc.list_slice(pa.array(ids, pa.list_(pa.int32())), prefix_length))
    return pa.concat_arrays(parts)


def _encode_bucket(requests: pa.Table, model: SentencePieceProcessor) -> pa.Table:
    """Encode one bucket's distinct chunks and return the token ids requested by each block."""
    payloads = [
        zstandard.decompress(arrays[0]) for arrays in requests["arrays"].to_pylist()
    ]
    requested_chunks = pc.split_pattern(
        pa.array(payloads, pa.binary()), _CHUNK_SEPARATOR
    )
    chunks = requested_chunks.flatten().dictionary_encode()
    lookup_table = _encode_chunks(chunks.dictionary, model)
    responses = requests.select(["lot", "bucket"]).to_pylist()
    for response, codes in zip(
        responses, pa.ListArray.from_arrays(requested_chunks.offsets, chunks.indices)
    ):
        ids = lookup_table.take(codes.values)
        distinct_ids, ranks, _ = _rank_by_frequency(ids.flatten().to_numpy())
        response["arrays"] = list(
            map(_compress_ints, (ids.value_lengths().to_numpy(), distinct_ids, ranks))
        )
    return pa.Table.from_batches([_to_message_batch(responses)])


def _assemble_documents(batches: Batches, suffix_ids: list[int]) -> Batches:
    """Join a block's layout with its responses, yielding the documents' token ids in small batches."""
    messages = (message for batch in batches for message in batch.to_pylist())
    layout, *responses = sorted(messages, key=lambda message: message["bucket"])
    counts, codes, bucket_ids = map(_decompress_ints, layout["arrays"])
    codes -= 1
    codes[codes < 0] = np.arange(codes.max(initial=-1) + 1, len(bucket_ids))
    response_arrays = [
        list(map(_decompress_ints, response["arrays"])) for response in responses
    ]
    # Treat the suffix ids as one extra chunk appended to every document.
    lengths = [
        *(chunk_lengths for chunk_lengths, _, _ in response_arrays),
        [len(suffix_ids)],
    ]
    ids = [
        *(distinct_ids[ranks] for _, distinct_ids, ranks in response_arrays),
        np.array(suffix_ids, np.int32),
    ]
    lookup_table = to_list_array(
        lengths_to_offsets(np.concatenate(lengths)), np.concatenate(ids)
    )
    code_to_index = np.argsort(np.argsort(bucket_ids, kind="stable")).astype(np.int32)
    lookup_indices = np.insert(
        code_to_index[codes], np.cumsum(counts), len(code_to_index)
    )
    doc_offsets = lengths_to_offsets(counts + 1)
    for start, end in pairwise(run_bounds(doc_offsets[:-1] // _CHUNKS_PER_BATCH)):
        encoded_chunks = lookup_table.take(
            lookup_indices[doc_offsets[start] : doc_offsets[end]]
        )
        id_offsets = encoded_chunks.offsets.to_numpy()[
            doc_offsets[start : end + 1] - doc_offsets[start]
        ]
        doc_ids = pa.array(layout["doc_ids"][start:end], pa.int64())
        yield pa.record_batch(
            {"doc_id": doc_ids, "ids": to_list_array(id_offsets, encoded_chunks.values)}
        )


def _decode_ids(ids: pa.ListArray, model: SentencePieceProcessor) -> pa.Array:
    texts = (
        model.decode(row.values.to_numpy()) if row.is_valid else None for row in ids
    )
    return pa.array(texts, pa.string(), size=len(ids))


def _resolve_requests(
    messages_df: DataFrame, handler: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the layouts and the responses from `handler`, deleting the processed request files.

    Block assignment depends on row order, so the messages are written to storage before any use.
    """
    staging_dir = create_scratch_folder(messages_df.sparkSession) / "parcels"
    flagged_df = messages_df.withColumn("is_request", col("bucket") != _LAYOUT_BUCKET)
    flagged_df.write.partitionBy("is_request").parquet(str(staging_dir))
    staged_df = messages_df.sparkSession.read.schema(flagged_df.schema).parquet(
        str(staging_dir)
    )
    responses_df = materialise(
        handler(staged_df.filter("is_request").drop("is_request"))
    )
    (staging_dir / "is_request=true").remove()
    return (
        staged_df.filter("NOT is_request").drop("is_request").unionByName(responses_df)
    )


def encode_pieces(
    docs: DataFrame,
    model_path: str | None = None,
    add_end: bool = True,
    decode: bool = False,
    lot_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return `doc_id` and token `ids` for each document, matching the SentencePiece library's output.

    If `decode` is set, `text` is added as in `decode_pieces`, but within the same task to avoid
    transferring the token ids.

    The model defaults to `piece_bpe_32k.model` in TOKENIZER_DIR. Null text is treated as empty and
    produces only the EOS id (if `add_end` is set); long texts are not truncated. `doc_id` is only
    passed through, so null ids and duplicate rows each produce an output row. Other columns are
    ignored, and empty input returns an empty DataFrame.
    """
    proto = _read_model_bytes(model_path)
    model = SentencePieceProcessor(model_proto=proto)
    _require_separable(model)
    suffix_ids = [model.eos_id()] if add_end else []

    def encode_requests(requests: pa.Table) -> pa.Table:
        return _encode_bucket(requests, SentencePieceProcessor(model_proto=proto))

    def assemble_block(batches: Batches) -> Batches:
        decoder = SentencePieceProcessor(model_proto=proto)
        for batch in _assemble_documents(batches, suffix_ids):
            yield (
                batch.append_column("text", _decode_ids(batch["ids"], decoder))
                if decode
                else batch
            )

    buckets = bucket_count(docs, TEXT_BYTES_PER_BUCKET)
    split_partition = partial(_split_into_blocks, buckets=buckets, lot_bytes=lot_bytes)
    messages_df = docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        split_partition, _MESSAGE_SCHEMA
    )
    blocks = _resolve_requests(
        messages_df,
        lambda df: group_by_bucket(df, buckets).applyInArrow(
            encode_requests, _MESSAGE_SCHEMA
        ),
    ).groupBy("lot")
    return blocks.applyInArrow(
        assemble_block, "doc_id long, ids array<int>" + ", text string" * decode
    )


def decode_pieces(encoded_df: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode `ids` into a `text` column, overwriting any existing one. Null `ids` decode to null."""
    proto = _read_model_bytes(model_path)

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = SentencePieceProcessor(model_proto=proto)
        for ids in batches:
            yield _decode_ids(ids, model)

    return encoded_df.withColumn("text", decode("ids"))
