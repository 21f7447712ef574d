"""Aggregate records into flows and enrich records with flow rates."""

from floodgauge.plans.flows.merging import flow_totals_merge
from floodgauge.plans.flows.rates import (
    flow_rates,
    record_flow_features,
    unscored_flows,
)

__all__ = ["flow_rates", "flow_totals_merge", "record_flow_features", "unscored_flows"]
