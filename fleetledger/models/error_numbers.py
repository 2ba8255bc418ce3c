"""Predict the error number of a failed step from its message."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, avg, col, count, lit

from fleetledger.functions.basic import is_true
from fleetledger.functions.clock import timestamp_literal
from fleetledger.functions.messages import mask_values, words
from fleetledger.operators.history import filter_failed, is_step
from fleetledger.schemas import HISTORY_KEY


def examples(history: DataFrame) -> DataFrame:
    """Return deduplicated failed steps that have a message, tokenized in full into ``words``."""
    steps = filter_failed(history).filter(is_step() & (col("message") != ""))
    columns = [*HISTORY_KEY, "sql_message_id", "collected_at"]
    deduplicated = steps.select(*columns, "message").distinct()
    return deduplicated.select(*columns, words(mask_values("message")).alias("words"))


def split_train_test(steps: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    """Use labelled steps collected before ``cutoff`` for training and the rest as the test set."""
    is_training = is_true(
        _has_error_number() & (col("collected_at") < timestamp_literal(cutoff))
    )
    return steps.filter(is_training), steps.filter(~is_training)


def train(training: DataFrame, model_path: str, *, num_features: int = 4096) -> None:
    """Fit a naive Bayes classifier on non-empty training data and save it to a new path.

    The model has one weight per hashed feature and error number, regardless of the row count.
    """
    weighted_examples = training.groupBy(
        "words", col("sql_message_id").cast("string")
    ).count()
    stages = [
        HashingTF(inputCol="words", outputCol="features", numFeatures=num_features),
        StringIndexer(
            inputCol="sql_message_id", outputCol="label", stringOrderType="alphabetAsc"
        ),
        # Most hash buckets are empty, so the default smoothing of 1 would suppress rare classes.
        NaiveBayes(weightCol="count", smoothing=0.05),
    ]
    Pipeline(stages=stages).fit(weighted_examples).save(model_path)


def score(steps: DataFrame, model_path: str) -> DataFrame:
    """Score steps with a saved model, returning ``predicted_message_id`` and ``confidence``."""
    vectorizer, label_indexer, classifier = PipelineModel.load(model_path).stages
    decoder = IndexToString(
        inputCol="prediction", outputCol="predicted", labels=label_indexer.labels
    )
    return decoder.transform(classifier.transform(vectorizer.transform(steps))).select(
        *HISTORY_KEY,
        "sql_message_id",
        col("predicted").cast("int").alias("predicted_message_id"),
        array_max(vector_to_array(col("probability"))).alias("confidence"),
    )


def with_null_predictions(steps: DataFrame) -> DataFrame:
    """Return null predictions in the schema of :func:`score`, for when there is no training data."""
    return steps.select(
        *HISTORY_KEY,
        "sql_message_id",
        lit(None).cast("int").alias("predicted_message_id"),
        lit(0.0).alias("confidence"),
    )


def evaluate(predictions: DataFrame) -> DataFrame:
    """Compute accuracy over the scored steps that have a known error number."""
    is_correct = is_true(col("predicted_message_id") == col("sql_message_id"))
    return predictions.filter(_has_error_number()).agg(
        count("*").alias("steps"), avg(is_correct.cast("int")).alias("accuracy")
    )


def _has_error_number() -> Column:
    return col("sql_message_id") > 0
