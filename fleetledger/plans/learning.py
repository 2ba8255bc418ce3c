"""Machine learning jobs over historical fleet data.

Each predictive job saves a new model under ``<output_dir>/models`` and scores with the saved model.
It logs evaluation metrics for the held-out rows and writes them, along with the model path, to the
``metrics`` table.
"""

from __future__ import annotations

import logging
import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fleetledger.models import (
    error_numbers,
    message_clusters,
    message_templates,
    past_runs,
    run_duration,
    run_failure,
    server_anomalies,
)
from fleetledger.monitor import read_current_tables
from fleetledger.plans.defaults import AS_OF, TRAINING_CUTOFF
from fleetledger.scratch import materialize, new_scratch_path
from fleetledger.sources.store import publish_result
from fleetledger.sources.tables import FleetTables

_LOG = logging.getLogger(__name__)


def predict_run_failure(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Train on runs before ``cutoff`` and predict the failure probability of each later run."""
    job_dir, model_path = _resolve_output_paths(spark, output_dir)
    runs = materialize(run_failure.examples(FleetTables(spark, data_dir).run_history))
    train_df, test_df = past_runs.split_at(runs, cutoff)
    run_failure.train(train_df, model_path)
    predictions = run_failure.score(test_df, model_path)
    _save_and_log_metrics(
        run_failure.evaluate(predictions, train_df), job_dir, model_path
    )
    return predictions


def predict_run_duration(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Train on runs before ``cutoff`` and predict an upper bound on each later run's duration."""
    job_dir, model_path = _resolve_output_paths(spark, output_dir)
    runs = materialize(run_duration.examples(FleetTables(spark, data_dir).run_history))
    train_df, test_df = past_runs.split_at(runs, cutoff)
    run_duration.train(train_df, model_path)
    predictions = run_duration.score(test_df, model_path)
    _save_and_log_metrics(
        run_duration.evaluate(predictions, train_df), job_dir, model_path
    )
    return predictions


def infer_error_number(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Train on error messages and predict error numbers for held-out and unlabeled failed steps."""
    job_dir, model_path = _resolve_output_paths(spark, output_dir)
    steps = materialize(
        error_numbers.examples(FleetTables(spark, data_dir).run_history)
    )
    train_df, test_df = error_numbers.split_train_test(steps, cutoff)
    if train_df.isEmpty():
        return error_numbers.with_null_predictions(test_df)
    error_numbers.train(train_df, model_path)
    predictions = error_numbers.score(test_df, model_path)
    _save_and_log_metrics(error_numbers.evaluate(predictions), job_dir, model_path)
    return predictions


def cluster_failure_messages(
    spark: SparkSession,
    data_dir: str,
    *,
    state_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Group logged step errors into at most 40 clusters; write each one's size and an example."""
    ledger = read_current_tables(spark, data_dir, state_dir).failures
    clustered = message_clusters.cluster_signatures(ledger)
    clusters = publish_result(
        message_clusters.describe_clusters(clustered), output_dir, "clusters"
    )
    return message_clusters.assign_clusters(ledger, clustered, clusters)


def mine_message_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine log templates from all messages and tag each history row with its template."""
    return message_templates.tag_messages(FleetTables(spark, data_dir).run_history)


def detect_server_anomalies(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Score each server's daily run, error and backup metrics by deviation from its baseline."""
    tables = FleetTables(spark, data_dir)
    return server_anomalies.detect_anomalies(
        tables.run_history, tables.backup_headers, as_of
    )


def _resolve_output_paths(
    spark: SparkSession, output_dir: str | None
) -> tuple[str, str]:
    """Return the job's output directory and a unique model path within it."""
    job_dir = output_dir or new_scratch_path(spark, "learning")
    return job_dir, f"{job_dir}/models/{uuid.uuid4().hex}"


def _save_and_log_metrics(metrics: DataFrame, job_dir: str, model_path: str) -> None:
    saved_metrics = publish_result(
        metrics.withColumn("model_path", lit(model_path)), job_dir, "metrics"
    )
    _LOG.info("Held-out results: %s", saved_metrics.first().asDict())
