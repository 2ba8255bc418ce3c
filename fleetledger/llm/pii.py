"""PII detection and redaction using gradient boosting over candidate spans.

High-recall regexes generate candidate spans, gradient-boosted trees score them on format and
context features, and isotonic regression calibrates the scores so thresholds are interpretable as
probabilities. Everything runs in the JVM, as DataFrame functions and Spark ML stages.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    exists,
    greatest,
    lit,
    map_from_arrays,
    pmod,
    row_number,
    size,
    sort_array,
    split,
    struct,
    upper,
    when,
    xxhash64,
    zip_with,
)

from fleetledger.functions.basic import is_true, zero_if_null
from fleetledger.llm.pii_candidates import PII_KINDS, generate_candidates
from fleetledger.llm.rows import (
    join_findings,
    evaluate_once,
    with_results,
    with_row_key,
)
from fleetledger.scratch import materialize

#: Cost of a false negative relative to a false positive, per PII kind. A span is redacted if its
#: probability is at least ``1 / (1 + cost)``, which minimizes the expected cost.
FALSE_NEGATIVE_COSTS = {
    "email": 2,
    "ip": 1,
    "card": 3,
    "phone": 1,
    "iban": 3,
    "national_id": 3,
    "secret": 3,
}

_ROW_KEY = ["id", "tag"]
_SPANS_TYPE = "array<struct<start: long, end: long, kind: string, certain: boolean, probability: double>>"
_EXAMPLES_PER_TASK = 25_000


def train_span_model(
    labeled_df: DataFrame,
    *,
    max_rows: int = 50_000,
    num_trees: int = 12,
    max_depth: int = 6,
) -> PipelineModel:
    """Train a span classifier on ``text`` and labeled ``spans`` (``kind``, ``start``, ``end``).

    At most ``max_rows`` distinct texts are sampled by hash. A candidate is a positive example if it
    matches a labeled span's offsets and kind. The trees are fit on 75% of the texts, with the rest
    held out for calibration. The result can be saved and loaded like any Spark ML model.
    """
    sample_df = (
        labeled_df.select(xxhash64("text").alias("example"), "text", "spans")
        .orderBy("example")
        .limit(max_rows)
    )

    def matches_candidate(span: Column) -> Column:
        has_same_offsets = (span.start == col("start")) & (span.end == col("end"))
        return has_same_offsets & (span.kind == col("kind"))

    candidates_df = materialize(
        generate_candidates(materialize(sample_df), ["example", "spans"])
        .select(
            "example",
            "features",
            is_true(exists("spans", matches_candidate)).cast("double").alias("label"),
        )
        .repartition(max_rows // _EXAMPLES_PER_TASK + 1)
    ).withColumn("features", array_to_vector("features"))
    is_held_out = pmod("example", 4) == 0
    gbt_model = GBTClassifier(
        maxIter=num_trees,
        maxDepth=max_depth,
        stepSize=0.5,
        maxBins=64,
        predictionCol="vote",
        seed=0,
    ).fit(candidates_df.filter(~is_held_out))
    calibration_model = IsotonicRegression(
        featuresCol="probability", featureIndex=1, predictionCol="calibrated"
    ).fit(gbt_model.transform(candidates_df.filter(is_held_out)))
    return PipelineModel([gbt_model, calibration_model])


def find_personal_data(
    documents: DataFrame,
    model: PipelineModel,
    *,
    false_negative_costs: Mapping[str, float] = FALSE_NEGATIVE_COSTS,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Annotate rows with PII ``spans`` and ``redacted`` text using placeholders like ``[IP]``.

    Spans are sorted by position and cover the code point range ``[start, end)``. Well-formed email
    addresses, IPv4 addresses, card numbers and international phone numbers are ``certain`` and are
    always kept, even if they overlap. Other spans the model accepts are kept unless an accepted
    span contains them; ties are broken alphabetically by kind. Overlapping spans are redacted
    together.

    Null and empty texts have no spans and are left unchanged; long texts are not truncated.
    Duplicate rows get the same result, null IDs pass through, and empty input returns no rows.
    """
    keyed_df = with_row_key(documents, keep)
    candidates_df = generate_candidates(keyed_df, _ROW_KEY).withColumn(
        "features", array_to_vector("features")
    )
    predictions_df = model.transform(candidates_df)
    costs = map_from_arrays(
        lit(list(PII_KINDS)),
        lit([float(false_negative_costs[kind]) for kind in PII_KINDS]),
    )
    scored_df = materialize(
        predictions_df.select(
            *_ROW_KEY, "start", "end", "kind", "is_certain", "calibrated"
        )
    )
    accepted_df = scored_df.filter(
        col("is_certain") | (col("calibrated") * (1 + costs[col("kind")]) >= 1)
    )

    span_window = Window.partitionBy(_ROW_KEY).orderBy(
        "start", desc("end"), desc("is_certain"), "kind"
    )
    max_previous_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    span = struct("start", "end", "kind", "is_certain", "calibrated").alias("span")
    spans_df = (
        accepted_df.withColumns(
            {
                "place": row_number().over(span_window),
                "covered": zero_if_null(max_previous_end),
            }
        )
        .filter(col("is_certain") | (col("end") > col("covered")))
        .groupBy(_ROW_KEY)
        .agg(sort_array(collect_list(struct("place", "covered", span))).alias("found"))
        .select(
            *_ROW_KEY,
            col("found.span").cast(_SPANS_TYPE).alias("spans"),
            "found.covered",
        )
    )
    return with_results(
        join_findings(keyed_df, spans_df, _ROW_KEY, elements=9 * size("spans")),
        spans=coalesce("spans", array()),
        redacted=when(col("spans").isNull(), col("text")).otherwise(_redact_text()),
    )


def _redact_text() -> Column:
    """Replace ``spans`` with placeholders; ``covered`` holds the maximum end of preceding spans."""
    spans = col("spans")

    def build_redacted_text(characters: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            length = greatest(end - start, lit(0))
            return array_join(
                F.slice(characters, start.cast("int") + 1, length.cast("int")), ""
            )

        def redact_span(span: Column, covered: Column) -> Column:
            placeholder = concat(lit("["), upper(span.kind), lit("]"))
            return when(
                span.start >= covered,
                concat(slice_text(covered, span.start), placeholder),
            )

        segments = zip_with(spans, col("covered"), redact_span)
        trailing_text = slice_text(array_max(spans["end"]), size(characters))
        return concat(array_join(segments, ""), trailing_text)

    # Array slicing is linear in the slice length; each substring would rescan from the text start.
    return evaluate_once(split("text", ""), build_redacted_text)
