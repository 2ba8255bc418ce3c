"""Spark ML training and inference on run history and ledger data."""
