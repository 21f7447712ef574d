"""Exact record ranks and single-pass approximate quartiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from floodgauge.functions.features import has_positive_duration, measured_byte_rate
from floodgauge.functions.text import traffic_type
from floodgauge.operators import sketches
from floodgauge.operators.ordering import with_ranks
from floodgauge.operators.quartiles import QUARTILES
from floodgauge.operators.reshape import unpivot_variables, variable_name
from floodgauge.plans.distributions.fits import CLASS_KEY
from floodgauge.schema import RECORD_VARIABLES
from floodgauge.sources.collector import read_records


def rank_by_byte_rate(records: DataFrame) -> DataFrame:
    with_byte_rate = records.filter(has_positive_duration()).withColumns(
        measured_byte_rate()
    )
    rates = with_byte_rate.select("record_id", "is_ddos", "byte_rate")
    ranked = with_ranks(rates, CLASS_KEY, ["byte_rate", "record_id"])
    return ranked.withColumnsRenamed(
        {"rank": "value_index", "group_size": "class_size"}
    )


def estimate_quartiles(records: DataFrame) -> DataFrame:
    """Return the exact count, min and max per series, plus quartiles within 0.1% rank error."""
    values = unpivot_variables(
        records.withColumns(measured_byte_rate()), RECORD_VARIABLES, *CLASS_KEY
    )
    exact_aggs = {
        "n": sketches.row_count(),
        "min_value": sketches.Sketch(F.min("value"), F.min),
        "max_value": sketches.Sketch(F.max("value"), F.max),
    }
    quartiles = sketches.quantiles(col("value"), [k / 4 for k in QUARTILES])
    stats = sketches.estimate(
        values, [*CLASS_KEY, "variable_no"], exact_aggs | {"quartiles": quartiles}
    )
    estimates = [col("quartiles")[k - 1].alias(f"q{k}") for k in QUARTILES]
    return stats.select(
        traffic_type(), variable_name(RECORD_VARIABLES), *exact_aggs, *estimates
    )


def record_value_ranks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the exact byte-rate rank of each positive-duration record within its class."""
    return rank_by_byte_rate(read_records(spark, input_dir))


def approx_record_quartiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the quartiles of the record variables per class in a single pass."""
    return estimate_quartiles(read_records(spark, input_dir))
