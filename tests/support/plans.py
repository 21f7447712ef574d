"""Helpers for inspecting a DataFrame's physical plan and partition sizes."""

import re

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def forbid_plan_pattern(
    monkeypatch: pytest.MonkeyPatch, spark: SparkSession, forbidden: str
) -> None:
    """Patch `collect` and `write` to fail if the physical plan matches the `forbidden` regex."""
    df_class = type(spark.range(0))

    def with_plan_check(action):
        def wrapper(df):
            assert not re.search(forbidden, plan := get_executed_plan(df)), plan
            return action(df)

        return wrapper

    monkeypatch.setattr(df_class, "collect", with_plan_check(df_class.collect))
    monkeypatch.setattr(
        df_class, "write", property(with_plan_check(df_class.write.fget))
    )


def get_max_partition_rows(df: DataFrame) -> int:
    """Return the row count of the largest partition, with all columns materialized."""
    partition_ids = df.withColumn("task", spark_partition_id()).toArrow()["task"]
    return max(entry["counts"] for entry in partition_ids.value_counts().to_pylist())
