"""Log template mining for scheduler messages.

Quoted names and numbers are always treated as variables, and masking them reduces the history to a
much smaller set of masked messages (*shapes*). Other variables are inferred: a token is a variable
if enough lines differ only in that token. Lines are mined individually, and consecutive repeats,
such as stack frames, collapse into one marked line, so traces of any depth share a template.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_join,
    array_repeat,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    flatten,
    get,
    lag,
    lit,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from fleetledger.functions.basic import is_true
from fleetledger.functions.messages import NUMBER_PATTERN, QUOTED_NAME_PATTERN
from fleetledger.operators.joins import lookup_join
from fleetledger.schemas import HISTORY_KEY
from fleetledger.scratch import materialize

SLOT = "<*>"
#: Suffix for a template line that may repeat consecutively.
REPEAT_MARKER = "<+>"

_VALUE_PATTERN = f"{QUOTED_NAME_PATTERN}|{NUMBER_PATTERN}|{re.escape(SLOT)}"
_TOKEN_PATTERN = rf"(?:{QUOTED_NAME_PATTERN}|\S)++"


def tag_messages(history: DataFrame, *, min_variants: int = 4) -> DataFrame:
    """Return deduplicated history rows with their template and ``slot_values``.

    Each slot has a list of values: a single value, or one per occurrence of a repeating line.
    ``template_id``, ``template`` and ``slot_values`` are null for rows without a message.
    ``template_id`` depends only on the template.
    """
    messages = history.select(*HISTORY_KEY, "message").distinct()
    shapes = materialize(
        history.select("message")
        .dropna()
        .distinct()
        .select(_mask_message_values())
        .distinct()
    )
    templates = materialize(_mine_templates(shapes, min_variants))
    tokens = regexp_extract_all("message", lit(_TOKEN_PATTERN), 0)
    values = flatten(zip_with(tokens, "pattern", _extract_slot_values))
    values_by_slot = transform(
        "slots", lambda indices: transform(indices, lambda index: get("values", index))
    )
    return (
        lookup_join(
            messages.select("*", _mask_message_values()), templates, ["shape"], "left"
        )
        # Use a generator (explode) so the values are computed once per row, not once per slot.
        .withColumn("values", explode(array(values))).select(
            *HISTORY_KEY, "template_id", "template", values_by_slot.alias("slot_values")
        )
    )


def _mask_message_values() -> Column:
    return regexp_replace("message", _VALUE_PATTERN, SLOT).alias("shape")


def _extract_slot_values(token: Column, pattern: Column) -> Column:
    """Extract slot values from a message token, given the template token at the same position."""
    inner_values = regexp_extract_all(token, lit(_VALUE_PATTERN), 0)
    return (
        when(pattern == SLOT, array(token))
        .when(pattern.contains(SLOT), inner_values)
        .otherwise(array())
    )


def _mine_templates(shapes: DataFrame, min_variants: int) -> DataFrame:
    """Return the template and slot mapping for each shape.

    ``pattern`` holds the template token for each token of the shape. ``slots`` holds each slot's
    indices into the flat array of values extracted from a message.
    """
    occurrences = shapes.select(
        "shape", posexplode(split("shape", r"[\r\n]+")).alias("place", "line")
    )
    lines = occurrences.select("line").distinct()
    lines = lines.withColumn("tokens", regexp_extract_all("line", lit(r"\S+"), 0))
    # Each pass can expose more variables. Tokens only ever become slots, so the loop terminates.
    while True:
        lines = materialize(
            _generalise_lines(lines.select("line", "tokens"), min_variants)
        )
        if lines.filter("changed").isEmpty():
            break

    runs = _run_length_encode_lines(lookup_join(occurrences, lines, ["line"]))
    repeat_flags = runs.groupBy("text").agg((F.max("times") > 1).alias("repeats"))
    repeat_indices = sequence(lit(0), col("times") - 1)
    slots = transform(
        array_repeat("first_value", col("slot_count")),
        lambda offset, slot: transform(
            repeat_indices, lambda repeat: offset + repeat * col("slot_count") + slot
        ),
    )
    line = struct(
        "run",
        concat_ws(" ", "text", when(col("repeats"), REPEAT_MARKER)).alias("text"),
        flatten(array_repeat("tokens", col("times"))).alias("tokens"),
        slots.alias("slots"),
    )
    template = array_join("lines.text", "\n")
    return (
        lookup_join(runs, repeat_flags, ["text"])
        .groupBy("shape")
        .agg(sort_array(collect_list(line)).alias("lines"))
        .select(
            "shape",
            xxhash64(template).alias("template_id"),
            template.alias("template"),
            flatten("lines.tokens").alias("pattern"),
            flatten("lines.slots").alias("slots"),
        )
    )


def _run_length_encode_lines(lines: DataFrame) -> DataFrame:
    """Collapse consecutive identical lines into a ``run`` with a repeat count and value offset."""
    shape_window = Window.partitionBy("shape").orderBy("place")
    starts_run = ~is_true(col("text") == lag("text").over(shape_window))
    return (
        lines.withColumn("text", array_join("tokens", " "))
        .withColumn("slot_count", regexp_count("text", lit(re.escape(SLOT))))
        .withColumn("starts_run", starts_run)
        .withColumn("run", count_if("starts_run").over(shape_window))
        .withColumn(
            "values_before", F.sum("slot_count").over(shape_window) - col("slot_count")
        )
        .groupBy("shape", "run", "text", "tokens", "slot_count")
        .agg(
            count("*").cast("int").alias("times"),
            F.min("values_before").cast("int").alias("first_value"),
        )
    )


def _generalise_lines(lines: DataFrame, min_variants: int) -> DataFrame:
    """Replace a token with a slot if otherwise identical lines have enough variants of it.

    Hashing avoids pairwise comparison. A line's hash is the XOR of its token hashes, so XORing
    one token back out gives a grouping key shared by the lines that differ only in that token.
    """
    token_hashes = transform("tokens", lambda token, pos: xxhash64(token, pos))
    line_hash = aggregate(
        token_hashes, lit(0).cast("long"), lambda acc, x: acc.bitwiseXOR(x)
    )
    tokens = (
        lines.select(
            xxhash64("line").alias("line_id"), line_hash.alias("whole"), "tokens"
        )
        .select("line_id", "whole", posexplode("tokens").alias("place", "token"))
        .withColumn("context", col("whole").bitwiseXOR(xxhash64("token", "place")))
    )
    variable_contexts = (
        tokens.filter(col("context") != 0)
        .groupBy("context")
        .agg(count_distinct("token").alias("variants"))
        .filter(col("variants") >= min_variants)
    )
    slots = (
        lookup_join(
            tokens.filter(col("token") != SLOT),
            variable_contexts,
            ["context"],
            "left_semi",
        )
        .groupBy("line_id")
        .agg(collect_list("place").alias("slots"))
    )
    generalised = transform(
        "tokens",
        lambda token, pos: when(array_contains("slots", pos), SLOT).otherwise(token),
    )
    return (
        lines.withColumn("line_id", xxhash64("line"))
        .join(slots, "line_id", "left")
        .select(
            "line",
            generalised.alias("tokens"),
            col("slots").isNotNull().alias("changed"),
        )
    )
