"""Predict a run's failure probability from the outcomes of its job's earlier runs."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, count, exp, greatest, lit, log, when

from fleetledger.functions.basic import zero_if_null
from fleetledger.functions.clock import DAY, HOUR, seconds_between
from fleetledger.functions.packed import FAILED, SUCCEEDED
from fleetledger.models.past_runs import with_past_run_aggregates
from fleetledger.operators.history import has_status, get_job_runs
from fleetledger.operators.sequences import running_max, total
from fleetledger.schemas import HISTORY_KEY

_RUN_COLUMNS = [*HISTORY_KEY, "job_id_guid", "start_time"]

# Pseudocounts that smooth the failure odds of jobs with little or no history.
_PRIOR_FAILURES, _PRIOR_SUCCESSES = 0.5, 3.5


def examples(history: DataFrame) -> DataFrame:
    """Return each failed or successful run's ``failed`` label, with ``signals`` as of its start."""
    failed = col("failed")
    runs = get_job_runs(history, FAILED, SUCCEEDED).select(
        *_RUN_COLUMNS, "end_time", has_status(FAILED).alias("failed")
    )
    with_aggregates = with_past_run_aggregates(
        runs,
        failures=total(failed.cast("int")),
        successes=total((~failed).cast("int")),
        last_failure=running_max(when(failed, col("at"))),
        last_success=running_max(when(~failed, col("at"))),
    )
    return with_aggregates.select(
        *runs.columns, array(*_feature_columns()).alias("signals")
    )


def train(training: DataFrame, model_path: str) -> None:
    """Fit a logistic regression and save it to a path that does not exist yet."""
    # Laplace smoothing: add one failure and one success so the fit is finite on any history.
    prior = training.sparkSession.range(2, numPartitions=1).select(
        (col("id") == 0).alias("failed"),
        lit([0.0] * len(_feature_columns())).alias("signals"),
    )
    labelled = (
        training.select("failed", "signals")
        .union(prior)
        .select(
            col("failed").cast("double").alias("label"),
            array_to_vector("signals").alias("features"),
        )
    )
    LogisticRegression(regParam=1e-3, maxIter=50, tol=1e-5).fit(labelled).save(
        model_path
    )


def score(runs: DataFrame, model_path: str) -> DataFrame:
    """Predict ``failure_probability`` for each run using a saved model."""
    model = LogisticRegressionModel.load(model_path)
    scored = model.transform(runs.withColumn("features", array_to_vector("signals")))
    probability = vector_to_array(col("probability"))[1]
    return scored.select(
        *_RUN_COLUMNS, "failed", probability.alias("failure_probability")
    )


def evaluate(scored: DataFrame, training: DataFrame) -> DataFrame:
    """Compute Brier scores for the model and a baseline that predicts the training failure rate."""
    label = col("failed").cast("double")
    failure_rate = training.agg(avg(label)).scalar()
    return scored.withColumn("baseline", failure_rate).agg(
        count("*").alias("runs"),
        avg((col("failure_probability") - label) ** 2).alias("model_error"),
        avg((col("baseline") - label) ** 2).alias("baseline_error"),
    )


def _feature_columns() -> list[Column]:
    log_odds = log(
        (col("failures") + _PRIOR_FAILURES) / (col("successes") + _PRIOR_SUCCESSES)
    )
    last_failure = col("last_failure")
    last_success = col("last_success")
    is_failing = zero_if_null(
        (last_failure == greatest(last_failure, last_success)).cast("double")
    )

    def compute_recency(event_time: Column, decay_seconds: int) -> Column:
        return zero_if_null(
            exp(-seconds_between(event_time, "start_time") / decay_seconds)
        )

    return [
        log_odds,
        is_failing,
        is_failing * log_odds,
        is_failing * compute_recency(last_success, DAY),
        compute_recency(last_failure, HOUR),
        compute_recency(last_failure, DAY),
    ]
