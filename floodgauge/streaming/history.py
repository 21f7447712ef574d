"""Per-second score history and alerts for live flows.

Each batch is pre-aggregated by flow and second, so even a high-volume flow contributes only one
row per second to ordered operations. Running totals start from the flow's state, which covers its
closed (finalized) seconds. The feed's latest second stays open because more data may arrive for
it. On exit, a job reports that second without closing it, so it can be completed after a restart.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnotnull,
    isnull,
    lead,
    lit,
    struct,
    when,
)

from floodgauge.functions.times import period_number, period_start
from floodgauge.operators.ordering import running_sum
from floodgauge.schema import FLOW_KEY, TOTALS
from floodgauge.sources.workspace import cached
from floodgauge.streaming.memory import KeyedStateStore
from floodgauge.streaming.runtime import LiveRun, Source
from floodgauge.streaming.scores import with_live_score
from floodgauge.streaming.totals import (
    sum_columns,
    with_initial_totals,
    latest_line_aggregates,
    with_bigint_totals,
)

# Values are epoch seconds. A row with a null `second` holds the state from closed seconds.
_MILESTONES = ("first_second", "alert_second", "closed_second")
_STATE_COLUMNS = (*FLOW_KEY, *TOTALS, *_MILESTONES)

# Called with a batch's per-second scores, the feed's latest second and the batch ID.
SecondsHandler = Callable[[DataFrame, int, int], None]


def second_to_timestamp(column_name: str, alias: str) -> Column:
    return period_start(col(column_name), 1).alias(alias)


def _aggregate_per_second(df: DataFrame) -> DataFrame:
    milestones = (F.max(name).alias(name) for name in _MILESTONES)
    return df.groupBy(*FLOW_KEY, "second").agg(
        *sum_columns(), *latest_line_aggregates(), *milestones
    )


def _merge_late_lines(per_second_df: DataFrame) -> DataFrame:
    """Reassign late lines from already closed seconds to their flow's first open second."""
    is_state_row = isnull("second")
    state_df = per_second_df.filter(is_state_row).dropDuplicates(list(FLOW_KEY))
    first_open_second = F.max("closed_second").over(Window.partitionBy(*FLOW_KEY)) + 1
    combined_df = per_second_df.filter(
        ~is_state_row & isnotnull("protocol")
    ).unionByName(state_df)
    second = when(~is_state_row, greatest("second", first_open_second))
    return _aggregate_per_second(combined_df.withColumn("second", second))


def score_seconds(per_second_df: DataFrame) -> DataFrame:
    """Score each second on its flow's running totals. The `own` struct keeps the original row."""
    second = col("second")
    flow_window = Window.partitionBy(*FLOW_KEY).orderBy(second.asc_nulls_first())
    running_totals = {total: running_sum(total, flow_window) for total in TOTALS}
    alert_second = coalesce("alert_second", when(col("flagged"), second))
    milestones = {
        "first_second": F.min(coalesce("first_second", second)).over(flow_window),
        "alert_second": F.min(alert_second).over(flow_window),
        "closed_second": coalesce(second, "closed_second"),
        "next_second": lead(second).over(flow_window),
    }
    cumulative_df = per_second_df.withColumn("own", struct("*")).withColumns(
        running_totals
    )
    return with_live_score(cumulative_df).withColumns(milestones)


def track_seconds(run: LiveRun, handler: SecondsHandler) -> DataFrame:
    """Process the feed to completion and return the scored rows for the second still open."""
    null_milestones = dict.fromkeys(_MILESTONES, lit(None).cast("bigint"))
    stream = with_initial_totals(run.records_and_ticks())
    stream = stream.withColumns(
        null_milestones | {"second": period_number(col("received_at"), 1)}
    )
    state_store = KeyedStateStore(
        run.table("memory"), FLOW_KEY, stream.select(*_STATE_COLUMNS).schema
    )
    open_second_table = run.table("open_second")
    schema = _aggregate_per_second(stream).schema
    second = col("second")
    next_second = col("next_second")

    def close_seconds_before(
        latest_second: int, per_second_df: DataFrame, batch_id: int
    ) -> None:
        with cached(score_seconds(_merge_late_lines(per_second_df))) as scored:
            handler(scored.filter(second.isNotNull()), latest_second, batch_id)
            is_last_closed = (second < latest_second) & (
                next_second.isNull() | (next_second >= latest_second)
            )
            state_store.save(scored.filter(is_last_closed), batch_id)
            pending_df = scored.filter(second >= latest_second).select("own.*")
            state_df = scored.filter(next_second >= latest_second).select(
                *_STATE_COLUMNS
            )
            open_second_df = pending_df.unionByName(state_df, allowMissingColumns=True)
            open_second_table.replace(
                open_second_df, batch_id, {"newest": latest_second}, keep_previous=True
            )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(_aggregate_per_second(batch_df)) as batch_totals:
            batch_max_second = batch_totals.agg(F.max(second)).first()[0]
            if batch_max_second is not None:
                per_second_df = batch_totals.unionByName(
                    open_second_table.read_or_empty(schema, batch_id)
                )
                close_seconds_before(
                    max(
                        batch_max_second,
                        open_second_table.note("newest") or batch_max_second,
                    ),
                    per_second_df,
                    batch_id,
                )

    run.for_each_batch(state_store.beside(stream), process_batch, "update")
    return score_seconds(open_second_table.read_or_empty(schema)).filter(
        second.isNotNull()
    )


def _append_report(
    run: LiveRun, table_name: str, build_report: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Append report rows for closed seconds to a table; return them plus the open second's rows."""
    report_table = run.table(table_name)

    def append_closed_seconds(
        scored: DataFrame, latest_second: int, batch_id: int
    ) -> None:
        report_table.append(
            build_report(scored.filter(col("second") < latest_second)), batch_id
        )

    open_second_report = build_report(track_seconds(run, append_closed_seconds))
    return report_table.read_or_empty(open_second_report.schema).unionByName(
        open_second_report
    )


def _format_history(scored: DataFrame) -> DataFrame:
    columns = (
        second_to_timestamp("second", "second_start"),
        "records",
        *TOTALS,
        "score",
        "flagged",
    )
    return with_bigint_totals(scored.select(*FLOW_KEY, *columns))


def _find_first_alerts(scored: DataFrame) -> DataFrame:
    seconds_to_alert = (col("second") - col("first_second")).alias("seconds_to_alert")
    alerts = scored.filter(col("second") == col("alert_second"))
    return alerts.select(
        *FLOW_KEY,
        second_to_timestamp("second", "alert_second"),
        "score",
        seconds_to_alert
    )


def live_score_history(
    spark: SparkSession, source: Source, checkpoint_dir: str | None = None
) -> DataFrame:
    """Write each live flow's score for every second in which it was active."""
    run = LiveRun.open(
        spark, "live_score_history", source, checkpoint_dir, in_order=True
    )
    return _append_report(run, "history", _format_history)


def live_first_alerts(
    spark: SparkSession, source: Source, checkpoint_dir: str | None = None
) -> DataFrame:
    """Write one alert per live flow, for the first second its score crosses the threshold."""
    run = LiveRun.open(
        spark, "live_first_alerts", source, checkpoint_dir, in_order=True
    )
    return _append_report(run, "alerts", _find_first_alerts)
