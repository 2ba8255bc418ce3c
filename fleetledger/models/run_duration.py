"""Predict a run's expected duration and the limit above which it is considered stuck.

Durations range from seconds to days, so they are modelled on a log scale. The limit is the
expected value plus a multiple of the job's standard deviation (``spread``). Real durations are
long-tailed, so the multiplier is calibrated on the training runs instead of assuming normality.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    expm1,
    greatest,
    lit,
    log1p,
    percentile_approx,
    sqrt,
    struct,
    try_divide,
    when,
)

from fleetledger.functions.basic import zero_if_null
from fleetledger.functions.packed import SUCCEEDED
from fleetledger.models.past_runs import with_past_run_aggregates
from fleetledger.operators.history import get_job_runs
from fleetledger.operators.sequences import running_max, total
from fleetledger.schemas import HISTORY_KEY

_RUN_COLUMNS = [*HISTORY_KEY, "job_id_guid", "duration_seconds"]

# Prior variance and its weight in runs, used to smooth the spread of jobs with little history.
_PRIOR_VARIANCE, _PRIOR_RUNS = 0.25, 4
_UNSEEN_JOB_SPREAD = 2.0
_UNCALIBRATED_MULTIPLE = 2.0


def examples(history: DataFrame) -> DataFrame:
    """Return each successful run's ``label``, with ``signals`` and ``spread`` as of its start."""
    label = col("label")
    runs = (
        get_job_runs(history, SUCCEEDED)
        .filter(col("duration_seconds") >= 0)
        .select(
            *_RUN_COLUMNS,
            "start_time",
            "end_time",
            log1p("duration_seconds").alias("label"),
        )
    )
    with_aggregates = with_past_run_aggregates(
        runs,
        seen=total(lit(1)),
        label_sum=total(label),
        square_sum=total(label * label),
        previous=running_max(struct("at", "instance_id", label)),
    )
    run_count = col("seen")
    sum_sq_deviations = greatest(
        col("square_sum") - col("label_sum") ** 2 / run_count, lit(0.0)
    )
    variance = (sum_sq_deviations + _PRIOR_VARIANCE * _PRIOR_RUNS) / (
        run_count - 1 + _PRIOR_RUNS
    )
    spread = when(run_count > 0, sqrt(variance * (1 + 1 / run_count))).otherwise(
        _UNSEEN_JOB_SPREAD
    )
    return with_aggregates.select(
        *runs.columns,
        array(*_feature_columns()).alias("signals"),
        spread.alias("spread"),
    )


def train(training: DataFrame, model_path: str, *, coverage: float = 0.96) -> None:
    """Fit the regression, calibrate the limit to ``coverage``, and save both to a new path."""
    # Add one synthetic zero-duration run so the fit is defined on an empty history.
    prior = training.sparkSession.range(1, numPartitions=1).select(
        lit(0.0).alias("label"), lit([0.0] * len(_feature_columns())).alias("signals")
    )
    labelled = _with_feature_vector(training.select("label", "signals").union(prior))
    model = LinearRegression(regParam=1e-3, solver="normal").fit(labelled)
    model.save(f"{model_path}/regression")

    scaled_residual = (col("label") - col("prediction")) / col("spread")
    multiplier = coalesce(
        percentile_approx(scaled_residual, coverage), lit(_UNCALIBRATED_MULTIPLE)
    )
    calibration = model.transform(_with_feature_vector(training)).agg(
        greatest(multiplier, lit(0.0)).alias("multiple")
    )
    calibration.write.parquet(f"{model_path}/calibration")


def score(runs: DataFrame, model_path: str) -> DataFrame:
    """Predict ``expected_seconds`` and ``limit_seconds`` for each run using a saved model."""
    model = LinearRegressionModel.load(f"{model_path}/regression")
    calibration = runs.sparkSession.read.schema("multiple DOUBLE").parquet(
        f"{model_path}/calibration"
    )
    expected = greatest("prediction", lit(0.0))
    limit = expected + calibration.first().multiple * col("spread")
    return model.transform(_with_feature_vector(runs)).select(
        *_RUN_COLUMNS,
        expm1(expected).alias("expected_seconds"),
        expm1(limit).alias("limit_seconds"),
    )


def evaluate(scored: DataFrame, training: DataFrame) -> DataFrame:
    """Compute limit coverage and the mean absolute log error of the model and training median."""
    actual = log1p("duration_seconds")
    median = training.agg(percentile_approx("label", 0.5)).scalar()
    return scored.withColumn("baseline", median).agg(
        count("*").alias("runs"),
        avg(F.abs(log1p("expected_seconds") - actual)).alias("model_error"),
        avg(F.abs(col("baseline") - actual)).alias("baseline_error"),
        avg((col("duration_seconds") <= col("limit_seconds")).cast("int")).alias(
            "coverage"
        ),
    )


def _feature_columns() -> list[Column]:
    run_count = col("seen")
    mean = try_divide("label_sum", run_count)
    return [
        zero_if_null(mean),
        zero_if_null(col("previous.label") - mean),
        (run_count == 0).cast("double"),
    ]


def _with_feature_vector(rows: DataFrame) -> DataFrame:
    return rows.withColumn("features", array_to_vector("signals"))
