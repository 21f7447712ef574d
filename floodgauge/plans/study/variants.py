"""Timing the analyses under other ways of reusing, laying out and joining the data.

Which way is fastest depends on the cluster and the capture, so this job measures it there, and
confirms on the way that every variant returns the same rows.
"""

import math
import time
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple, TypeVar

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from floodgauge.operators.hot_keys import Join
from floodgauge.operators.joins import (
    JOIN_STRATEGIES,
    broadcast_join,
    fits_broadcast,
    default_partition_count,
    shuffle_join,
)
from floodgauge.plans.detector.scoring import confusion_matrix
from floodgauge.plans.distributions.fits import fit_flows
from floodgauge.plans.flows.rates import aggregate_flows
from floodgauge.plans.study.analyses import STUDY_COLUMNS, build_analyses
from floodgauge.plans.traffic.hosts import most_attacked_hosts
from floodgauge.plans.traffic.services import get_top_services, rank_services
from floodgauge.sources.captures import read_captures
from floodgauge.sources.catalog import read_catalog
from floodgauge.sources.workspace import cached, create_local_dataframe, stored

_SINGLE_PASS_ANALYSES = (
    "traffic_share_report",
    "attack_protocol_report",
    "attack_time_span",
)
_TIMINGS_SCHEMA = (
    "analysis string, variant string, join_used string, setup_seconds double, seconds double, "
    "result_rows bigint, same_rows boolean"
)

Result = TypeVar("Result")


class Trial(NamedTuple):
    analysis: str
    variant: str
    # The time it took to prepare the table or cache that the plan reads, or to measure it.
    setup_seconds: float
    plan: Callable[[], DataFrame]
    join_used: str | None = None


def same_rows(first: Sequence[Row], second: Sequence[Row]) -> bool:
    """Whether two results are equal but for the rounding that the order of a sum causes."""

    def alike(a: object, b: object) -> bool:
        both_floats = isinstance(a, float) and isinstance(b, float)
        return str(a) == str(b) or (both_floats and math.isclose(a, b, rel_tol=1e-9))

    pairs = zip(sorted(first), sorted(second), strict=False)
    return len(first) == len(second) and all(all(map(alike, a, b)) for a, b in pairs)


def _time_call(work: Callable[[], Result]) -> tuple[Result, float]:
    started = time.perf_counter()
    return work(), time.perf_counter() - started


def _services(records: DataFrame, catalog: DataFrame, join: Join) -> DataFrame:
    return get_top_services(rank_services(records, catalog, join))


def _sized_join(plan: Callable[..., DataFrame]) -> tuple[str, Join]:
    """Measure the lookup that a plan joins, and choose between broadcast and shuffle once."""
    lookups = []

    def note_lookup(rows: DataFrame, lookup: DataFrame, key: list[str]) -> DataFrame:
        lookups.append(lookup)
        return rows.join(lookup, key)

    plan(join=note_lookup)
    if all(map(fits_broadcast, lookups)):
        return broadcast_join.__name__, partial(broadcast_join, known_to_fit=True)
    return shuffle_join.__name__, shuffle_join


def generate_join_trials(
    name: str, plan: Callable[..., DataFrame], setup: float
) -> Iterator[Trial]:
    """A plan that takes a `join`, under each strategy."""
    for strategy, join in JOIN_STRATEGIES.items():
        if join is broadcast_join:
            (used, chosen), measuring = _time_call(partial(_sized_join, plan))
            yield Trial(
                name,
                "join_by_size",
                setup + measuring,
                partial(plan, join=chosen),
                used,
            )
        else:
            yield Trial(name, strategy, setup, partial(plan, join=join), strategy)


def _generate_cached_trials(
    records: DataFrame, catalog: DataFrame, setup: float
) -> Iterator[Trial]:
    """Other layouts, joins and intermediate caches on top of cached records."""
    plans = {name: analysis.plan for name, analysis in build_analyses(catalog).items()}
    for name, plan in plans.items():
        yield Trial(name, "cached_records", setup, partial(plan, records))

    coalesced = records.coalesce(default_partition_count(records))
    for name in _SINGLE_PASS_ANALYSES:
        yield Trial(name, "coalesced", setup, partial(plans[name], coalesced))

    yield from generate_join_trials(
        "attacked_services_report", partial(_services, records, catalog), setup
    )
    yield from generate_join_trials(
        "detector_evaluation", partial(confusion_matrix, records), setup
    )

    totals = records.groupBy("destination_address", "is_ddos").agg(
        F.sum("bytes").alias("bytes")
    )
    for name, variant, intermediate, plan in (
        ("attacked_hosts_report", "cached_totals", totals, most_attacked_hosts),
        (
            "flow_rate_distributions",
            "cached_flows",
            aggregate_flows(records),
            fit_flows,
        ),
    ):
        with cached(intermediate):
            _, filling = _time_call(intermediate.count)
            yield Trial(name, variant, setup + filling, partial(plan, intermediate))


def _generate_trials(decoded: DataFrame, catalog: DataFrame) -> Iterator[Trial]:
    """All trials in running order. Each cache lives just as long as the trials that read it."""
    shares = build_analyses(catalog)["traffic_share_report"].plan
    yield Trial("traffic_share_report", "raw_lines", 0.0, partial(shares, decoded))
    records, storing = _time_call(partial(stored, decoded))
    for name, analysis in build_analyses(catalog).items():
        yield Trial(name, "stored_records", storing, partial(analysis.plan, records))
    with cached(records):
        _, caching = _time_call(records.count)
        yield from _generate_cached_trials(records, catalog, storing + caching)


def _rows_of(trial: Trial) -> list[Row]:
    """No analysis returns more than eight rows."""
    return trial.plan().collect()


def benchmark_variants(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per analysis and variant. `same_rows` compares it with the analysis's first one.

    `join_used` is the strategy that really ran: a lookup too large to broadcast is shuffled.
    """
    first_results, timings = {}, []
    for trial in _generate_trials(records, catalog):
        rows, seconds = _time_call(partial(_rows_of, trial))
        agrees = same_rows(first_results.setdefault(trial.analysis, rows), rows)
        labels = trial.analysis, trial.variant, trial.join_used
        timings.append((*labels, trial.setup_seconds, seconds, len(rows), agrees))
    return create_local_dataframe(records.sparkSession, timings, _TIMINGS_SCHEMA)


def study_variant_timings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Time the analyses with different caching, partitioning and joins, and compare their rows."""
    records = read_captures(spark, input_dir).select(*STUDY_COLUMNS)
    return benchmark_variants(records, read_catalog(spark, input_dir))
