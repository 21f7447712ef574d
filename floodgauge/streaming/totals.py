"""Overflow-safe totals of live records that can be re-aggregated in any order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, max_by

from floodgauge.functions.arithmetic import try_cast_bigint, to_wide_integer
from floodgauge.functions.times import epoch_micros
from floodgauge.schema import MEASURES, TOTALS

LINE_VALUE_COLUMNS = (*MEASURES, "rate")


def with_initial_totals(records: DataFrame) -> DataFrame:
    """Add a `records` count of 1 and the three totals, initialised from each record's values."""
    initial_values = (
        to_wide_integer("packets"),
        to_wide_integer("bytes"),
        col("duration"),
    )
    totals = dict(zip(TOTALS, initial_values, strict=True))
    return records.withColumns({"records": lit(1).cast("bigint")} | totals)


def sum_columns(*names: str) -> list[Column]:
    """Sum each column, keeping its name. Defaults to the columns added by `with_initial_totals`."""
    return [F.sum(name).alias(name) for name in names or ("records", *TOTALS)]


def latest_line_aggregates() -> list[Column]:
    """Return aggregates for the latest line's arrival time and values, keeping the column names.

    Arrival order is encoded as one number rather than a struct so Spark can use hash aggregation.
    """
    micros = epoch_micros(col("received_at")).cast("decimal(18, 0)")
    order_key = micros * expr(f"{2**64}BD") + col("line_id")
    latest_values = [
        max_by(name, order_key).alias(name) for name in ("line_id", *LINE_VALUE_COLUMNS)
    ]
    return [F.max("received_at").alias("received_at"), *latest_values]


def with_bigint_totals(df: DataFrame) -> DataFrame:
    """Cast decimal totals to bigint, or null on overflow. Other totals and scores are unaffected."""
    decimal_columns = [name for name, dtype in df.dtypes if dtype.startswith("decimal")]
    return df.withColumns(
        {name: try_cast_bigint(col(name)) for name in decimal_columns}
    )
