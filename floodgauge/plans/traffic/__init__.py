"""Traffic volume reports by class, protocol, service and host."""

from floodgauge.plans.traffic.estimates import (
    approx_distinct_attackers,
    approx_heavy_hitters,
)
from floodgauge.plans.traffic.hosts import (
    attacked_hosts_chart,
    attacked_hosts_report,
    host_traffic_totals,
)
from floodgauge.plans.traffic.rollup import traffic_rollup
from floodgauge.plans.traffic.services import (
    attacked_port_shares,
    attacked_services_lookup,
    attacked_services_ranking,
    attacked_services_report,
    services_text_table,
    unlisted_attacked_services,
)
from floodgauge.plans.traffic.shares import (
    attack_protocol_report,
    attack_time_span,
    class_duration_counts,
    traffic_share_report,
)

__all__ = [
    "approx_distinct_attackers",
    "approx_heavy_hitters",
    "attack_protocol_report",
    "attack_time_span",
    "attacked_hosts_chart",
    "attacked_hosts_report",
    "attacked_port_shares",
    "attacked_services_lookup",
    "attacked_services_ranking",
    "attacked_services_report",
    "class_duration_counts",
    "host_traffic_totals",
    "services_text_table",
    "traffic_rollup",
    "traffic_share_report",
    "unlisted_attacked_services",
]
