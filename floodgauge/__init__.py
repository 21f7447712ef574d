"""Floodgauge: batch and streaming analysis of network-flow records under DDoS floods."""

__version__ = "0.1.0"
