"""Running state and scores per live flow.

Unlike in batch scoring, a live flow's totals include all its records, regardless of duration.
State is maintained by streaming aggregations, which pre-aggregate in each task before the shuffle.
Each batch reads and writes state only for the flows it contains.
"""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    desc,
    isnotnull,
    isnull,
    lit,
    max_by,
    when,
    xxhash64,
)

from floodgauge.functions.detector import FIXED_DETECTOR, Detector
from floodgauge.functions.features import derived_features
from floodgauge.functions.times import floor_time
from floodgauge.plans.detector.fitting import fit_and_save
from floodgauge.schema import FLOW_KEY, MEASURES, TOTALS
from floodgauge.sources.files import Location
from floodgauge.sources.parameters import load_detector
from floodgauge.sources.workspace import cached
from floodgauge.streaming.feeds import EVERY_SECOND_TRIGGER, RELAY_LOG, StoredLog
from floodgauge.streaming.memory import KeyedStateStore
from floodgauge.streaming.runtime import (
    LiveRun,
    Source,
    resolve_input_folder,
    is_input_folder,
)
from floodgauge.streaming.totals import (
    LINE_VALUE_COLUMNS,
    sum_columns,
    with_initial_totals,
    latest_line_aggregates,
    with_bigint_totals,
)

PRINTED_FLOWS = 10

_SECOND_SUMS = tuple(f"second_{measure}" for measure in MEASURES)
_VERDICT_COLUMNS = ("score", "flagged")


def aggregate_flow_state(records: DataFrame) -> DataFrame:
    """Aggregate each flow's record count, totals and latest line. State never expires."""
    return (
        with_initial_totals(records)
        .groupBy(*FLOW_KEY)
        .agg(*sum_columns(), *latest_line_aggregates())
    )


def with_live_score(
    flows: DataFrame, detector: Detector = FIXED_DETECTOR, prefix: str = ""
) -> DataFrame:
    """Score rows that contain a single line's values and the flow's totals."""
    return flows.withColumns(derived_features()).withColumns(detector.verdict(prefix))


def score_active_and_idle(
    state: DataFrame, detector: Detector = FIXED_DETECTOR
) -> DataFrame:
    """Compute both the active and the idle verdict for each flow.

    An idle flow has line values of 0, so its verdict changes only when a new record arrives.
    """
    last_values = {f"last_{name}": col(name) for name in LINE_VALUE_COLUMNS}
    active = with_live_score(state, detector, "active_").withColumns(last_values)
    idle = active.withColumns(dict.fromkeys(LINE_VALUE_COLUMNS, lit(0)))
    scored = with_live_score(idle, detector, "idle_")
    verdict_columns = [
        f"{mode}_{name}" for mode in ("active", "idle") for name in _VERDICT_COLUMNS
    ]
    last_second = floor_time(col("received_at"), 1).alias("last_second")
    return with_bigint_totals(
        scored.select(*FLOW_KEY, *TOTALS, last_second, *last_values, *verdict_columns)
    )


def get_current_scores(scored: DataFrame) -> DataFrame:
    """Resolve the output of `score_active_and_idle` to scores as of the feed's latest second.

    A row with a null flow key holds a heartbeat's timestamp.
    """
    is_active = col("last_second") == col("newest_second")
    value_pairs = {
        f"last_{name}": (col(f"last_{name}"), 0) for name in LINE_VALUE_COLUMNS
    }
    value_pairs |= {
        name: (col(f"active_{name}"), col(f"idle_{name}")) for name in _VERDICT_COLUMNS
    }
    current_values = [
        when(is_active, active).otherwise(idle).alias(name)
        for name, (active, idle) in value_pairs.items()
    ]
    timestamped = scored.withColumn(
        "newest_second", scored.agg(F.max("last_second")).scalar()
    )
    return timestamped.filter(isnotnull("protocol")).select(
        *FLOW_KEY, *TOTALS, *current_values
    )


class Watchlist:
    """The top-scoring flows to display, re-ranked against each batch's most suspicious flows."""

    def __init__(self):
        self._shown: dict[int, Row] = {}
        self._newest_second = None
        self._any_active = False

    def update(self, updated_flows: DataFrame) -> bool:
        """Merge rows from `score_active_and_idle`. Return False if no current score is affected."""
        is_shown = col("flow_hash").isin(list(self._shown))
        sort_keys = (
            isnull("protocol") | is_shown,
            col("last_second"),
            col("active_score"),
        )
        hashed = updated_flows.withColumn("flow_hash", xxhash64(*FLOW_KEY))
        rows = hashed.orderBy(*map(desc, sort_keys), *FLOW_KEY).take(
            2 * PRINTED_FLOWS + 1
        )
        flows = {row.flow_hash: row for row in rows if row.protocol}
        has_changes = bool(flows) or self._any_active

        previous_second = self._newest_second
        seconds = filter(None, [previous_second, *(row.last_second for row in rows)])
        self._newest_second = max(seconds, default=None)
        stays_active = self._any_active and self._newest_second == previous_second
        self._any_active = stays_active or any(map(self._is_active, flows.values()))
        candidates = sorted(
            (self._shown | flows).values(), key=self._verdict, reverse=True
        )
        self._shown = {row.flow_hash: row for row in candidates[:PRINTED_FLOWS]}
        return has_changes

    def __str__(self) -> str:
        rows = [
            (*row[: len(FLOW_KEY)], *self._verdict(row)) for row in self._shown.values()
        ]
        cells = [list(map(str, row)) for row in [(*FLOW_KEY, *_VERDICT_COLUMNS), *rows]]
        widths = [max(map(len, column)) for column in zip(*cells, strict=True)]
        return "\n".join(f"|{'|'.join(map(str.ljust, row, widths))}|" for row in cells)

    def _is_active(self, flow: Row) -> bool:
        return flow.last_second == self._newest_second

    def _verdict(self, flow: Row) -> tuple[float, bool]:
        mode = "active" if self._is_active(flow) else "idle"
        return flow[f"{mode}_score"], flow[f"{mode}_flagged"]


def _with_second_sums(records: DataFrame) -> DataFrame:
    sums = dict(zip(_SECOND_SUMS, map(col, TOTALS), strict=True))
    return with_initial_totals(records).withColumns(
        sums | {"last_second": floor_time(col("received_at"), 1)}
    )


def _keep_last_second(second_sums: DataFrame) -> DataFrame:
    """Reduce the output of `_with_second_sums`, or of this function, to one row per updated flow."""
    flow_aggregates = [
        *sum_columns(),
        *latest_line_aggregates(),
        bool_or("is_new").alias("is_new"),
    ]
    return (
        second_sums.groupBy(*FLOW_KEY, "last_second")
        .agg(*flow_aggregates, *sum_columns(*_SECOND_SUMS))
        .groupBy(*FLOW_KEY)
        .agg(
            *flow_aggregates,
            F.max("last_second").alias("last_second"),
            *(max_by(name, "last_second").alias(name) for name in _SECOND_SUMS),
        )
        .filter("is_new")
    )


def _score_last_second(flows: DataFrame) -> DataFrame:
    values = dict(zip(MEASURES, map(col, _SECOND_SUMS), strict=True))
    scored = with_live_score(flows.withColumns(values))
    return with_bigint_totals(
        scored.select(*FLOW_KEY, "last_second", *_SECOND_SUMS, *_VERDICT_COLUMNS)
    )


def live_flow_scores(
    spark: SparkSession,
    source: Source,
    checkpoint_dir: str | None = None,
    parameters_dir: str | None = None,
) -> DataFrame:
    """Score every live flow, including idle ones, and print ten suspicious flows after each batch.

    The fixed detector is used unless `parameters_dir` points to the output of `detector_fit`.
    """
    run = LiveRun.open(spark, "live_flow_scores", source, checkpoint_dir)
    state = aggregate_flow_state(run.records_and_ticks())
    stream = score_active_and_idle(state, load_detector(spark, parameters_dir))
    scores = run.table("scores", FLOW_KEY)
    watchlist = Watchlist()
    if scores.versions():
        watchlist.update(scores.read())

    def save_and_print(batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as updated_flows:
            if watchlist.update(updated_flows):
                scores.append(updated_flows, batch_id)
        print(watchlist, end="\n\n")

    run.for_each_batch(stream, save_and_print, "update")
    return get_current_scores(scores.read_or_empty(stream.schema))


def live_socket_monitor(
    spark: SparkSession, source: Source, checkpoint_dir: str | None = None
) -> DataFrame:
    """Monitor `socket://host:port` indefinitely, printing ten suspicious flows every second.

    Given an input folder instead of an address, the monitor replays the relay log with the same
    trigger interval and returns each flow's final verdict when the log ends.
    """
    if is_input_folder(source):
        source = StoredLog(
            Location(spark, source) / RELAY_LOG, trigger=EVERY_SECOND_TRIGGER
        )
    return live_flow_scores(spark, source, checkpoint_dir).select(
        *FLOW_KEY, *_VERDICT_COLUMNS
    )


def live_second_sum_scores(
    spark: SparkSession, source: Source, checkpoint_dir: str | None = None
) -> DataFrame:
    """Score each live flow on the sums over its last active second instead of its last record."""
    run = LiveRun.open(spark, "live_second_sum_scores", source, checkpoint_dir)
    second_sums = _with_second_sums(run.records())
    scores = run.table("scores", FLOW_KEY)
    state_store = KeyedStateStore(run.table("memory"), FLOW_KEY, second_sums.schema)

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(_keep_last_second(batch)) as updated_flows:
            if updated_flows.count():
                scores.append(_score_last_second(updated_flows), batch_id)
                state_store.save(updated_flows, batch_id)

    run.for_each_batch(state_store.beside(second_sums), score_batch, "update")
    return scores.read_or_empty(_score_last_second(second_sums).schema)


def live_fitted_scores(
    spark: SparkSession,
    source: Source,
    checkpoint_dir: str | None = None,
    parameters_dir: str | None = None,
) -> DataFrame:
    """Score each live flow's latest line with both the fitted and the fixed detector.

    If `parameters_dir` is omitted, parameters are fitted on the source folder's collector records.
    """
    folder = resolve_input_folder(source, parameters_dir, "saved parameters")
    fitted_detector = load_detector(
        spark, parameters_dir or fit_and_save(spark, folder)
    )
    run = LiveRun.open(spark, "live_fitted_scores", source, checkpoint_dir)
    flows = aggregate_flow_state(run.records())
    scored = with_live_score(
        with_live_score(flows, prefix="fixed_"), fitted_detector, "fitted_"
    )
    verdict_columns = ("fixed_score", "fixed_flagged", "fitted_score", "fitted_flagged")
    return run.upsert_to("scores", FLOW_KEY, scored.select(*FLOW_KEY, *verdict_columns))
