"""Data quality checks on collector records, used to assess the reliability of the analyses."""

from floodgauge.plans.audits.labels import flow_label_conflicts
from floodgauge.plans.audits.records import (
    record_consistency_audit,
    resent_record_audit,
)

__all__ = ["flow_label_conflicts", "record_consistency_audit", "resent_record_audit"]
