"""Finds duplicate keys at the scale of one key per word of a corpus.

One Spark row per key would be many times larger than the corpus. Instead, keys are hash-partitioned
into buckets, and each batch shuffles one row of packed columns per bucket. The bucket count grows
with the corpus, so each bucket fits in a task's memory. To avoid skew from hot keys, a batch sends
a key to its bucket at most twice, as further copies are already known to be duplicates.
"""

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from floodgauge.llm.words import rebatch_by_text_bytes

TEXT_BYTES_PER_BUCKET = 16 * 1024 * 1024

_NUMPY_TYPES = {"int": np.int32, "long": np.int64}
_PROBE, _INDEXED, _SETTLED = range(3)


@dataclass(frozen=True)
class Probes:
    """The probe keys of one batch.

    `hashes` determine the bucket, and the `key` column is compared within it. If the `indexed` mask
    is given, a duplicate key counts only if at least one occurrence, in any batch, is indexed.
    """

    hashes: np.ndarray
    columns: Mapping[str, np.ndarray]
    indexed: np.ndarray | None = None


def bucket_count(docs: DataFrame, bytes_per_bucket: int = TEXT_BYTES_PER_BUCKET) -> int:
    """Return the bucket count: one per `bytes_per_bucket` of text, and at least one per core."""
    total_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    return max(
        math.ceil(total_bytes / bytes_per_bucket),
        docs.sparkSession.sparkContext.defaultParallelism,
    )


def group_by_bucket(df: DataFrame, buckets: int) -> GroupedData:
    """Group by `bucket`, assigning buckets to partitions round-robin.

    Hash partitioning a small number of large groups would cause skew.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionById(min(buckets, num_partitions), "bucket").groupBy("bucket")


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def _assign_probe_roles(probes: Probes) -> np.ndarray:
    """Assign each probe a role, marking a batch's copies of a key beyond two as `_SETTLED`."""
    order = np.argsort(probes.hashes)
    hashes = probes.hashes[order]
    keys = probes.columns["key"][order]
    sorted_roles = np.full(len(order), _INDEXED, np.uint8)
    if probes.indexed is not None:
        bounds = run_bounds(hashes)
        is_indexed = np.logical_or.reduceat(probes.indexed[order], bounds[:-1])
        sorted_roles[np.repeat(~is_indexed, np.diff(bounds))] = _PROBE
    sorted_roles[2:][(hashes[2:] == hashes[:-2]) & (keys[2:] == keys[:-2])] = _SETTLED
    roles = np.empty_like(sorted_roles)
    roles[order] = sorted_roles
    return roles


def _pack_values(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.array(
        [part.tobytes() for part in np.split(values, bounds[1:-1])], pa.binary()
    )


def _unpack_values(packed_values: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(packed_values.to_pylist()), dtype)


def _partition_probes(
    probes: Probes, dtypes: Mapping[str, type], buckets: int
) -> pa.RecordBatch:
    roles = _assign_probe_roles(probes)
    bucket_ids = probes.hashes >> 32
    duplicate_indices = np.flatnonzero(roles == _SETTLED)
    bucket_ids[duplicate_indices] += duplicate_indices.astype(np.uint64)
    bucket_ids = (bucket_ids % buckets).astype(np.min_scalar_type(buckets))
    order = np.argsort(bucket_ids, kind="stable")
    bounds = run_bounds(bucket_ids[order])
    columns = {
        name: probes.columns[name].astype(dtype) for name, dtype in dtypes.items()
    }
    return pa.record_batch(
        {"bucket": bucket_ids[order[bounds[:-1]]].astype(np.int32)}
        | {
            name: _pack_values(values[order], bounds)
            for name, values in columns.items()
        }
        | {"role": _pack_values(roles[order], bounds)}
    )


def _probe_bucket(packed_probes: pa.Table, dtypes: Mapping[str, type]) -> pa.Table:
    """Return a bucket's probes that match a repeated indexed key or are known duplicates."""
    columns = {
        name: _unpack_values(packed_probes[name], dtype)
        for name, dtype in dtypes.items()
    }
    keys = columns["key"]
    roles = _unpack_values(packed_probes["role"], np.uint8)
    sorted_keys = np.sort(keys[roles != _SETTLED])
    duplicate_keys = pa.array(sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]])
    index = pa.array(keys[roles == _INDEXED])
    index = index.filter(pc.is_in(index, duplicate_keys))
    is_hit = pc.or_(pc.is_in(keys, index), roles == _SETTLED)
    return pa.table(columns).filter(is_hit)


def find_repeated_keys(
    texts: DataFrame,
    build_probes: Callable[[pa.RecordBatch], Probes],
    column_types: Mapping[str, str],
    buckets: int,
) -> DataFrame:
    """Return one row per probe with a repeated key, with the int or long columns in `column_types`.

    There are no false negatives. False positives occur if keys collide within a bucket, or if an
    unindexed key occurs three times in one batch. `texts` must have a deterministic row order (see
    `with_deterministic_order`), as it decides which copies of a key are sent to its bucket.
    """
    dtypes = {name: _NUMPY_TYPES[sql_type] for name, sql_type in column_types.items()}

    def partition_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for probes in map(build_probes, rebatch_by_text_bytes(batches)):
            if len(probes.hashes):
                yield _partition_probes(probes, dtypes, buckets)

    def find_bucket_matches(packed_probes: pa.Table) -> pa.Table:
        return _probe_bucket(packed_probes, dtypes)

    packed_schema = ", ".join(f"{name} binary" for name in [*column_types, "role"])
    output_schema = ", ".join(
        f"{name} {sql_type}" for name, sql_type in column_types.items()
    )
    packed_probes = texts.mapInArrow(partition_batches, f"bucket int, {packed_schema}")
    return group_by_bucket(packed_probes, buckets).applyInArrow(
        find_bucket_matches, output_schema
    )
