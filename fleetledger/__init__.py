"""Job-failure monitoring and restore planning for a fleet of database servers, on Spark."""

from fleetledger.monitor import Monitor
from fleetledger.operators.alerts import AlertPolicy
from fleetledger.session import build_session
from fleetledger.sources.store import read_result
from fleetledger.sources.tables import FleetTables

__all__ = ["AlertPolicy", "FleetTables", "Monitor", "build_session", "read_result"]
