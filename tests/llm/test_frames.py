"""Test that materialising a DataFrame cleans up shuffle files and restores the session config."""

import time
from pathlib import Path

from floodgauge.llm.frames import with_deterministic_order, materialise


def test_materialise_removes_shuffle_files_and_restores_config(spark):
    def list_shuffle_files():
        local_dirs = (
            spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
        )
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*")
        }

    original_conf = spark.conf.getAll
    existing_files = list_shuffle_files()
    df = materialise(spark.range(100).repartition(3))
    deadline = time.monotonic() + 10
    while list_shuffle_files() - existing_files:
        assert time.monotonic() < deadline
    assert spark.conf.getAll == original_conf and len(df.collect()) == 100


def test_deterministic_order_materialises_only_shuffled_input(spark):
    df = spark.range(10)
    assert (
        with_deterministic_order(df) is df
        and with_deterministic_order(df.repartition(2)).inputFiles()
    )
