"""Deterministically shuffle rows into shards using a keyed permutation of global row numbers.

The permutation is a Feistel network whose domain size is the smallest perfect square covering all
row numbers. Out-of-range outputs are permuted again until they are in range (cycle walking; see
Black and Rogaway, "Ciphers with Arbitrary Finite Domains", 2002). A row's shard and slot can
therefore be computed from its row number alone, and vice versa.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    call_function,
    col,
    lit,
    pmod,
    when,
    xxhash64,
)

from floodgauge.llm.frames import let, make_struct, temp_column_name, with_struct_fields
from floodgauge.operators.ordering import with_ranks

FEISTEL_ROUNDS = 8


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))


@dataclass(frozen=True)
class Permutation:
    """A seeded pseudorandom permutation of the integers in [0, `size`)."""

    size: int
    seed: int = 0

    def image(self, index: Column) -> Column:
        return self._walk(index, self._encrypt)

    def preimage(self, position: Column) -> Column:
        return self._walk(position, self._decrypt)

    @property
    def _side(self) -> int:
        return math.isqrt(max(self.size, 1) - 1) + 1

    def _scrambled(self, half: Column, round_index: Column) -> Column:
        return pmod(
            xxhash64(lit(self.seed).cast("long"), round_index, half), lit(self._side)
        )

    def _encrypt(self, index: Column) -> Column:
        def encrypt_round(value: Column, round_index: Column) -> Column:
            left = _integer_divide(value, self._side)
            right = value % self._side
            return (
                right * self._side
                + (left + self._scrambled(right, round_index)) % self._side
            )

        return aggregate(lit(list(range(FEISTEL_ROUNDS))), index, encrypt_round)

    def _decrypt(self, index: Column) -> Column:
        def decrypt_round(value: Column, round_index: Column) -> Column:
            left = _integer_divide(value, self._side)
            right = value % self._side
            previous_left = pmod(
                right - self._scrambled(left, round_index), lit(self._side)
            )
            return previous_left * self._side + left

        return aggregate(
            lit(list(reversed(range(FEISTEL_ROUNDS)))), index, decrypt_round
        )

    def _walk(self, index: Column, permute: Callable[[Column], Column]) -> Column:
        """Apply `permute` until the result is in range (cycle walking).

        No out-of-range value is visited twice, so their count bounds the number of iterations.
        Few rows need any extra iterations.
        """
        steps = array_repeat(index, self._side**2 - self.size)

        def walk_step(value: Column, _: Column) -> Column:
            return when(value < self.size, value).otherwise(permute(value))

        return let(
            permute(index.cast("long")),
            lambda x: when(x >= self.size, aggregate(steps, x, walk_step)).otherwise(x),
        )


def assign_shards(
    df: DataFrame, n_shards: int, order: Sequence[str] = ("doc_id",), seed: int = 0
) -> DataFrame:
    """Add zero-based `row_number`, `shard` and `slot` columns, overwriting any existing ones.

    Rows are numbered by `order`, nulls first, so file layout and partitioning don't affect the
    result. Shard sizes differ by at most one row, and slots are contiguous. Rows that tie on
    `order`, including duplicates, get distinct positions but may swap between runs. Other columns,
    including null or long texts, pass through unchanged. Empty input returns an empty DataFrame.
    """
    if n_shards < 1:
        raise ValueError("shards must be positive")
    sort_cols = [f"key_{i}" for i in range(len(order))]
    passthrough_cols = [f"carried_{i}" for i in range(len(df.columns))]
    ranked_df = with_ranks(
        df.select(*order, "*").toDF(*sort_cols, *passthrough_cols), [], sort_cols
    )
    row_number_col = temp_column_name()
    assignment = let(
        Permutation(ranked_df.count(), seed).image(col(row_number_col)),
        lambda position: make_struct(
            row_number=col(row_number_col),
            shard=(position % n_shards).cast("int"),
            slot=_integer_divide(position, n_shards),
        ),
    )
    numbered_df = ranked_df.select(*passthrough_cols, "rank").toDF(
        *df.columns, row_number_col
    )
    return with_struct_fields(numbered_df, assignment).drop(row_number_col)


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write a new Parquet directory per shard. Reading its files in name order gives slot order.

    Multiple tasks write each shard, so a small number of arbitrarily large shards is supported.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)
