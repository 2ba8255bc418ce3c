"""Structured Streaming versions of the jobs.

Each job stores its checkpoint and output under one directory and resumes from there. ``start``
returns a running query; call ``finish`` only when no more input will ever arrive.
"""

from fleetledger.streaming.alerts import HourlyAlertStream
from fleetledger.streaming.catalog import CatalogSyncStream
from fleetledger.streaming.health import JobHealthStream
from fleetledger.streaming.history import DedupHistoryStream, FailureRateStream
from fleetledger.streaming.incidents import IncidentStream
from fleetledger.streaming.jobs import read_stream
from fleetledger.streaming.polling import MonitorStream
from fleetledger.streaming.restores import RestorePlanStream

__all__ = [
    "CatalogSyncStream",
    "DedupHistoryStream",
    "FailureRateStream",
    "HourlyAlertStream",
    "IncidentStream",
    "JobHealthStream",
    "MonitorStream",
    "RestorePlanStream",
    "read_stream",
]
