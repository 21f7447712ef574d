"""Analyses of attack timing, intensity and sources for each host."""

from floodgauge.plans.attacks.campaigns import attack_campaigns
from floodgauge.plans.attacks.episodes import attack_episodes
from floodgauge.plans.attacks.load import peak_open_records, traffic_surges
from floodgauge.plans.attacks.origins import (
    target_source_spread,
    top_sources_per_target,
)

__all__ = [
    "attack_campaigns",
    "attack_episodes",
    "peak_open_records",
    "target_source_spread",
    "top_sources_per_target",
    "traffic_surges",
]
