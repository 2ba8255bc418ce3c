"""Cluster step error messages by text similarity to identify common failure causes."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from fleetledger.functions.messages import signature, words
from fleetledger.operators.joins import lookup_join
from fleetledger.scratch import materialize

_MESSAGE_COLUMN = "job_step_failure_message"


def cluster_signatures(
    ledger: DataFrame, *, num_clusters: int = 40, seed: int = 7
) -> DataFrame:
    """Return each error signature with its ``cluster_id``, ``ledger_rows`` and first ``example``.

    K-means runs on distinct signatures weighted by row count. This has the same optimum as
    clustering every row, but even a very frequent error is only a single data point.
    """
    signatures = materialize(
        _with_signature(ledger)
        .groupBy("signature")
        .agg(
            count("*").alias("ledger_rows"),
            F.min(struct("job_failure_id", _MESSAGE_COLUMN))[_MESSAGE_COLUMN].alias(
                "example"
            ),
        )
    )
    if signatures.isEmpty():
        return signatures.withColumn("cluster_id", lit(0))
    vectorizer = PipelineModel(
        [
            HashingTF(
                inputCol="words", outputCol="presence", numFeatures=1 << 11, binary=True
            ),
            Normalizer(inputCol="presence", outputCol="features"),
        ]
    )
    features = vectorizer.transform(signatures.withColumn("words", words("signature")))
    # The default solver fails when there are fewer distinct points than clusters.
    kmeans = KMeans(
        k=num_clusters,
        seed=seed,
        solver="row",
        weightCol="ledger_rows",
        predictionCol="cluster_id",
    )
    return materialize(
        kmeans.fit(features)
        .transform(features)
        .select(*signatures.columns, "cluster_id")
    )


def describe_clusters(clustered_signatures: DataFrame) -> DataFrame:
    """Return each cluster's ledger row count and an example of its most frequent signature."""
    return clustered_signatures.groupBy("cluster_id").agg(
        F.sum("ledger_rows").alias("cluster_rows"),
        F.max(struct("ledger_rows", "example"))["example"].alias("example_message"),
    )


def assign_clusters(
    ledger: DataFrame, clustered_signatures: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Return the cluster ID and cluster size for each ledger row that has a step message."""
    cluster_lookup = lookup_join(clustered_signatures, clusters, ["cluster_id"])
    return lookup_join(_with_signature(ledger), cluster_lookup, ["signature"]).select(
        "job_failure_id", "job_step_message_id", "cluster_id", "cluster_rows"
    )


def _with_signature(ledger: DataFrame) -> DataFrame:
    return ledger.filter(col(_MESSAGE_COLUMN) != "").withColumn(
        "signature", signature(_MESSAGE_COLUMN)
    )
