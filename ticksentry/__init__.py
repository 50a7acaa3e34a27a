"""Market tick surveillance on Spark: feed replication, bars, spikes and alerts, in batch and streaming modes."""

from ticksentry.config import MonitorRules
from ticksentry.session import build_session

__all__ = ["MonitorRules", "build_session"]
