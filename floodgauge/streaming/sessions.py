"""Session windows over live flows, with state evicted after an inactivity gap."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructField, StructType

from floodgauge.schema import FLOW_KEY
from floodgauge.sources.wire import decode_live_records
from floodgauge.streaming.runtime import LiveRun, Source
from floodgauge.streaming.totals import (
    sum_columns,
    with_initial_totals,
    with_bigint_totals,
)

SESSION_GAP_SECONDS = 60

# Session state fields that have no corresponding output column.
_INTERNAL_STATE_FIELDS = ("session_window", "isEmpty")


def aggregate_sessions(
    records: DataFrame, silence_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Aggregate to one row per session. A gap of exactly `silence_seconds` doesn't end a session."""
    session_window = F.session_window("arrival", f"{silence_seconds} seconds")
    sessions = (
        with_initial_totals(records)
        .groupBy(*FLOW_KEY, session_window)
        .agg(
            F.min("received_at").alias("session_start"),
            F.max("received_at").alias("last_received_at"),
            *sum_columns(),
        )
    )
    return sessions.drop("session_window")


def _get_open_sessions(state: DataFrame, columns: list[str]) -> DataFrame:
    """Map open-session state to `columns` by position, as Spark names aggregates by function."""
    column_names = iter(columns)
    fields = [
        StructField(
            field.name if field.name in _INTERNAL_STATE_FIELDS else next(column_names),
            field.dataType,
        )
        for field in state.schema["value"].dataType
    ]
    renamed = state.select(col("value").cast(StructType(fields)).alias("session"))
    return renamed.select(*(f"session.{name}" for name in columns))


def live_flow_sessions(
    spark: SparkSession,
    source: Source,
    checkpoint_dir: str | None = None,
    silence_seconds: int = SESSION_GAP_SECONDS,
) -> DataFrame:
    """Write a flow's session and evict its state after an inactivity gap (one minute by default).

    The result includes sessions still open when the feed ends. They stay open for the next run.
    """
    run = LiveRun.open(
        spark, "live_flow_sessions", source, checkpoint_dir, in_order=True
    )
    sessions = aggregate_sessions(
        decode_live_records(run.timed_lines()), silence_seconds
    )
    closed_sessions = run.append_to("sessions", with_bigint_totals(sessions))
    if (state := run.saved_state()) is None:
        return closed_sessions
    return closed_sessions.unionByName(
        with_bigint_totals(_get_open_sessions(state, sessions.columns))
    )
