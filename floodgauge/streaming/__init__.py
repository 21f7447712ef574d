"""Structured Streaming jobs over the live feed.

Each live job takes a *source* and a checkpoint folder. The source is an input folder containing
the relay log (bounded); `socket://host:port` or `follow:folder` (unbounded); or a `Feed`. The two
replay jobs in `rehearsal` accept only an input folder. The checkpoint folder stores the job's
offsets, state and tables, so a job restarted from the same checkpoint resumes where it stopped
and processes the lines logged since. A job returns its result when its feed ends.
"""

from floodgauge.streaming.blocklist import live_source_blocklist
from floodgauge.streaming.counters import (
    live_replay_safe_totals,
    live_service_counts,
    live_target_windows,
)
from floodgauge.streaming.health import (
    live_feature_drift,
    live_feed_health,
    live_records_decode,
)
from floodgauge.streaming.history import live_first_alerts, live_score_history
from floodgauge.streaming.rehearsal import (
    live_restart_recovery,
    replayed_capture_evaluation,
)
from floodgauge.streaming.scores import (
    live_fitted_scores,
    live_flow_scores,
    live_second_sum_scores,
    live_socket_monitor,
)
from floodgauge.streaming.sessions import live_flow_sessions

__all__ = [
    "live_feature_drift",
    "live_feed_health",
    "live_first_alerts",
    "live_fitted_scores",
    "live_flow_scores",
    "live_flow_sessions",
    "live_records_decode",
    "live_replay_safe_totals",
    "live_restart_recovery",
    "live_score_history",
    "live_second_sum_scores",
    "live_service_counts",
    "live_socket_monitor",
    "live_source_blocklist",
    "live_target_windows",
    "replayed_capture_evaluation",
]
