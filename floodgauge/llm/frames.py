"""DataFrame and Column helpers shared by the corpus operators."""

import threading
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    explode,
    lit,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from floodgauge.operators.joins import fits_broadcast
from floodgauge.sources.workspace import stored

ROW_KEY = ["row_hash", "route"]

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SETTINGS_LOCK = threading.Lock()


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once for `body`. Otherwise Spark may recompute it for each array element."""
    return transform(array(value), lambda bound: body(bound))[0]


def make_struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


def indices(count: Column) -> Column:
    """Return the array 0 to `count - 1`, or an empty array if `count` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def array_sum(values: Column, data_type: str = "long") -> Column:
    return aggregate(values, lit(0).cast(data_type), lambda acc, x: acc + x)


def row_key() -> list[Column]:
    """Return a 96-bit hash key over id and text, which tolerates null and duplicate ids.

    Identical texts with different ids get different keys, which avoids skew in a shuffle.
    """
    return [
        xxhash64("doc_id", "text").alias("row_hash"),
        F.hash("doc_id", "text").alias("route"),
    ]


def temp_column_name() -> str:
    return f"column_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Flatten a struct into top-level columns, overwriting any with the same names.

    The struct passes through `explode` so that downstream filters don't recompute it.
    """
    temp_col = temp_column_name()
    exploded = df.select("*", explode(array(struct_col)).alias(temp_col))
    fields = exploded.schema[temp_col].dataType.names
    return exploded.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def materialise(df: DataFrame) -> DataFrame:
    """Write `df` to shared storage and clean up the shuffle files used to compute it."""
    conf = df.sparkSession.conf
    with _SETTINGS_LOCK:
        was_unset = conf.get(_SHUFFLE_CLEANUP_SETTING, None) is None
        if was_unset:
            conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return stored(df)
    finally:
        if was_unset:
            conf.unset(_SHUFFLE_CLEANUP_SETTING)


def with_deterministic_order(df: DataFrame) -> DataFrame:
    """Materialise `df` if its plan has a shuffle, so row order is stable across task retries."""
    is_shuffled = "Exchange" in df._jdf.queryExecution().executedPlan().toString()
    return materialise(df) if is_shuffled else df


def materialise_for_join(df: DataFrame) -> DataFrame:
    """Materialise one side of a join, adding a broadcast hint if its measured size allows."""
    materialised = materialise(df)
    return broadcast(materialised) if fits_broadcast(materialised) else materialised


def join_findings(
    docs: DataFrame, findings: DataFrame, build_result: Callable[[Column], Column]
) -> DataFrame:
    """Left join `findings` on the row key and add the struct fields returned by `build_result`.

    `build_result` receives the matching row as a struct, or null for unmatched documents.
    `findings` must have at most one row per row key.
    """
    match_col = temp_column_name()
    keys = {key: temp_column_name() for key in ROW_KEY}
    keyed = docs.withColumns(dict(zip(keys.values(), row_key())))
    join_conditions = [col(alias) == col(match_col)[key] for key, alias in keys.items()]
    df = keyed.join(
        findings.select(struct("*").alias(match_col)), join_conditions, "left"
    )
    return with_struct_fields(df, build_result(col(match_col))).drop(
        match_col, *keys.values()
    )
