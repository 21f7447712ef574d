"""Test that the permutation is bijective and shards are balanced, contiguous and reproducible."""

from pathlib import Path
from statistics import correlation
from zlib import crc32

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from floodgauge.llm import queries
from floodgauge.llm.sharding import Permutation, assign_shards, write_shards
from tests.llm.corpus import (
    create_documents_df,
    to_sorted_tuples,
    make_edge_case_rows,
    add_conflicting_columns,
)


def assert_shards_balanced_and_contiguous(sharded_rows, num_shards):
    assert sorted(row.slot * num_shards + row.shard for row in sharded_rows) == list(
        range(len(sharded_rows))
    )
    assert all(0 <= row.shard < num_shards for row in sharded_rows)


@pytest.mark.parametrize("size", [1, 2, 5, 16, 17, 1025])
def test_permutation_is_bijective(spark, size):
    permutation = Permutation(size, seed=3)
    permuted_df = spark.range(size, numPartitions=1).withColumn(
        "image", permutation.image(col("id"))
    )
    rows = permuted_df.withColumn("back", permutation.preimage(col("image"))).collect()
    assert sorted(row.image for row in rows) == list(range(size))
    assert all(row.back == row.id for row in rows)


def test_permutation_scales_to_a_trillion_rows_without_lookup_table(spark):
    permutation = Permutation(10**12 + 1)
    permuted_df = spark.range(2000).withColumn("image", permutation.image(col("id")))
    ids, positions, preimages = zip(
        *permuted_df.select("*", permutation.preimage(col("image"))).collect()
    )
    assert preimages == ids and 0.99e12 < max(positions) <= 10**12
    assert abs(correlation(ids, positions)) < 0.1
    assert abs(correlation(positions[1:], positions[:-1])) < 0.1


def test_shard_assignment_depends_on_seed_not_partitioning(strained):
    def get_assignments(df, seed):
        return to_sorted_tuples(assign_shards(df, 7, seed=seed))

    docs_df = create_documents_df(
        strained, [(i * 37 % 500, "same text") for i in range(500)]
    )
    assert (
        get_assignments(docs_df, 1)
        == get_assignments(docs_df.repartition(11), 1)
        != get_assignments(docs_df, 2)
    )


def test_assigns_every_edge_case_row_to_a_shard(strained):
    rows = make_edge_case_rows() + [(1, "a third of all rows")] * 9
    sharded_rows = assign_shards(
        add_conflicting_columns(create_documents_df(strained, rows)), 4
    ).collect()
    assert_shards_balanced_and_contiguous(sharded_rows, 4)
    assert to_sorted_tuples(
        (row.doc_id, row.text) for row in sharded_rows
    ) == to_sorted_tuples(rows)
    assert {row.rank for row in sharded_rows} == {"extra"}
    assert assign_shards(create_documents_df(strained, []), 4).collect() == []


def test_shard_files_are_sorted_by_slot(strained, tmp_path):
    write_shards(
        assign_shards(strained.range(90).toDF("doc_id"), 3), str(tmp_path / "shards")
    )
    for shard in range(3):
        files = sorted(Path(tmp_path, "shards", f"shard={shard}").glob("*.parquet"))
        slots = [pq.ParquetFile(file).read()["slot"].to_pylist() for file in files]
        assert sum(slots, []) == list(range(30))


def test_recorded_documents(spark, recorded):
    docs_df = queries.read_table(spark, recorded).select(
        "doc_id", col("text").cast("binary")
    )
    sharded_rows = queries.shuffled_shards(spark, recorded).collect()
    assert_shards_balanced_and_contiguous(sharded_rows, 8)
    expected = [
        (doc_id, len(text) + 1, crc32(text), "rows")
        for doc_id, text in docs_df.collect()
    ]
    assert to_sorted_tuples(row[:4] for row in sharded_rows) == to_sorted_tuples(
        expected
    )
