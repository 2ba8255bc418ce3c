"""Default job settings."""

from datetime import datetime

from fleetledger.operators.alerts import AlertPolicy

# Reference time used as "now". Jobs never read the system clock, so runs are reproducible;
# scheduled runs pass their own ``as_of``.
AS_OF = datetime(2024, 1, 31)

ALERT_POLICY = AlertPolicy(default_recipient="ops@example.com")

# Target timestamp for point-in-time restores.
RESTORE_TARGET = datetime(2024, 1, 27, 12)

# Train/test split: models are trained on data before this timestamp and evaluated on later data.
TRAINING_CUTOFF = datetime(2024, 1, 24)
