"""Single-pass DataFrame reshaping helpers, mainly for unpivoting columns into rows."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    inline,
    isnotnull,
    lit,
    posexplode,
    struct,
)
from pyspark.sql.types import StructType

from floodgauge.sources.workspace import create_local_dataframe


def inline_rows(rows: Iterable[Mapping[str, object]]) -> Column:
    """Build a generator that emits one row per mapping of column names to expressions or literals."""
    structs = [
        struct(*(lit(value).alias(name) for name, value in row.items())) for row in rows
    ]
    return inline(array(*structs))


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def unpivot_variables(
    df: DataFrame, variables: Sequence[str], *id_cols: str
) -> DataFrame:
    """Unpivot `variables` into rows of `variable_no` and `value` (a double), dropping nulls.

    Indexes are much cheaper to group and sort by than names. Use `variable_name` to restore names.
    """
    exploded = posexplode(array(*variables).cast("array<double>")).alias(
        "variable_no", "value"
    )
    return df.select(*id_cols, exploded).filter(isnotnull("value"))


def variable_name(variables: Sequence[str]) -> Column:
    return lit(list(variables))[col("variable_no")].alias("variable")


def add_missing_groups(summary: DataFrame, column: str, values: Iterable) -> DataFrame:
    """Reindex a summary keyed by `column` to `values`, filling missing groups with nulls."""
    schema = StructType([summary.schema[column]])
    expected_groups = create_local_dataframe(
        summary.sparkSession, [(value,) for value in values], schema
    )
    return expected_groups.join(broadcast(summary), column, "left")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df), dfs)
