"""Reconstruct reply-ordered conversation threads from quoted text, and strip the quotes.

Email, forum and chat archives rarely record reply relationships, but replies quote their parent
with a ``>`` prefix. Joining hashes of quoted passages to hashes of original passages identifies
each message's parent. Quotes are hashed map-side, so their text is never shuffled, and no stage
loads a whole conversation into a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_remove,
    array_union,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    flatten,
    get,
    inline,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from fleetledger.functions.basic import fill_template, zero_if_null, int_divide
from fleetledger.llm.rows import evaluate_once
from fleetledger.operators.graphs import find_roots
from fleetledger.operators.joins import lookup_join
from fleetledger.operators.sequences import running_max, number_rows, scan, total
from fleetledger.scratch import materialize

CHATML_TEMPLATE = "<|im_start|>{role}\n{text}<|im_end|>\n"

_QUOTE_PREFIX = r"(?:[ \t]*+>)*+"
_FENCED_CODE = r"```[^\n]*+(?:\n(?!```)[^\n]*+)*+\n```[^\n]*+"
# A block is fenced code (quote markers are ignored) or consecutive lines with the same quote prefix.
_BLOCK = rf"(?dm)^(?:{_FENCED_CODE}|({_QUOTE_PREFIX})[^\n]*+(?:\n(?!```)\1(?![ \t]*+>)[^\n]*+)*+)"
# The attribution line that email clients add before a quote, in English, German, French and Spanish.
_ATTRIBUTION = (
    rf"(?dm)^({_QUOTE_PREFIX})(?=[^\n]*+\n(?:\1[ \t]*+\n)*+\1[ \t]*+>)"
    r"[^\n]*(?:wrote|writes|schrieb[^\n:]{0,80}|a écrit|escribió) ?:[ \t]*+\n"
)
_SENTENCE_END = r"[.!?。！？\n](?:(?<=[.!?])(?=\s)|(?<=[。！？])|(?<=\n)(?=[ \t>]*+\n))"
_SEPARATOR = "\x1f"
_ROWS_PER_SLICE = 4096


def link_quotations(messages: DataFrame, *, min_passage_chars: int = 8) -> DataFrame:
    """Build reply threads from messages with ``conv_id``, ``turn``, ``role`` and ``text`` columns.

    Quotes and attribution lines are removed from ``text``. For each quote ``level``, ``quotes``
    gives the ``turn`` of the earlier message in the conversation where most of the quoted text
    originated; ties go to the later message. Passages are sentences and lines, normalised to
    lowercase letters and digits. Those shorter than ``min_passage_chars`` after normalisation are
    matched only if they form a whole block.

    ``parent_turn`` is the source of the shallowest quote level. A message without a linked quote
    falls back to the parent inferred from other messages' nested quotes, then to the previous
    message; ``link`` records the method used. ``position`` is the zero-based index in a pre-order
    traversal of the reply tree, oldest reply first. ``depth`` is the number of ancestors.

    Duplicate rows are dropped. Null text is treated as empty, null turns sort last, ties on
    ``turn`` are broken by a hash, and null ``conv_id`` values form one conversation. Texts are
    never truncated, other columns are ignored, and empty input returns no rows.
    """
    sort_keys = ["conv_id", asc_nulls_last("turn"), "digest"]
    parsed = number_rows(
        _parse_messages(messages, min_passage_chars).distinct(), sort_keys, "message"
    )
    parent_links = materialize(
        _resolve_parents(parsed, materialize(_find_quote_sources(parsed)))
    )
    quotes = transform("sources", lambda quote: struct(quote.level, quote.source.turn))
    quotes = coalesce(quotes, array()).cast("array<struct<level: int, turn: long>>")
    return (
        parsed.join(parent_links, "message")
        .join(_compute_reply_order(parent_links), "message")
        .select(
            "conv_id",
            "position",
            "turn",
            "role",
            "text",
            col("parent.turn").alias("parent_turn"),
            "link",
            "depth",
            "quote_levels",
            quotes.alias("quotes"),
        )
    )


def render_conversations(
    threads: DataFrame, template: str = CHATML_TEMPLATE, *, messages_per_part: int = 256
) -> DataFrame:
    """Render the output of :func:`link_quotations` as one ``text`` per ``conv_id`` and ``part``.

    Long conversations are split into parts so that no value grows without bound.
    """
    rendered = fill_template(
        template, role=coalesce("role", lit("unknown")), text=col("text")
    )
    sorted_messages = sort_array(
        collect_list(struct("position", rendered.alias("rendered")))
    )
    return threads.groupBy(
        "conv_id", int_divide("position", messages_per_part).alias("part")
    ).agg(
        count("*").alias("n_messages"),
        array_join(sorted_messages["rendered"], "").alias("text"),
    )


def _parse_messages(messages: DataFrame, min_passage_chars: int) -> DataFrame:
    """Extract each message's unquoted ``text`` and its hashed ``passages`` at each quote level."""

    def parse_block(block: Column) -> Column:
        level = regexp_count(regexp_extract(block, f"^{_QUOTE_PREFIX}", 0), lit(">"))
        return struct(level.alias("level"), block.alias("text"))

    def hash_passages(block: Column) -> Column:
        return transform(
            _extract_passages(block.text, min_passage_chars),
            lambda passage: struct(
                xxhash64("conv_id", passage).alias("hash"),
                block.level.alias("level"),
                length(passage).alias("chars"),
            ),
        )

    text = regexp_replace(coalesce("text", lit("")), "\r\n?", "\n")
    blocks = regexp_extract_all(regexp_replace(text, _ATTRIBUTION, ""), lit(_BLOCK), 0)
    return (
        messages.select("conv_id", "turn", "role", "text")
        .withColumn("blocks", transform(blocks, parse_block))
        .select(
            "conv_id",
            col("turn").cast("long"),
            "role",
            xxhash64("role", "text").alias("digest"),
            _extract_unquoted_text(col("blocks")).alias("text"),
            zero_if_null(array_max("blocks.level")).alias("quote_levels"),
            flatten(transform("blocks", hash_passages)).alias("passages"),
        )
    )


def _extract_unquoted_text(blocks: Column) -> Column:
    """Concatenate the unquoted blocks, trimming leading blank lines and trailing whitespace."""
    unquoted_text = array_join(
        F.filter(blocks, lambda block: block.level == 0)["text"], "\n"
    )
    return regexp_replace(rtrim(unquoted_text, lit(" \t\n\v\f")), r"\A\s*\n", "")


def _extract_passages(block: Column, min_chars: int) -> Column:
    """Return a block's distinct sentences, lines and full text as lowercase letters and digits."""

    def remove_char(text: Column, character: str) -> Column:
        return replace(text, lit(character))

    def split_passages(normalized: Column) -> Column:
        sentences = remove_char(normalized, "\n")
        lines = remove_char(normalized, _SEPARATOR)
        parts = concat(split(sentences, _SEPARATOR), split(lines, "\n"))
        long_parts = F.filter(parts, lambda part: length(part) >= min_chars)
        return array_remove(
            array_union(long_parts, array(remove_char(lines, "\n"))), ""
        )

    # Normalise once, preserving both sentence and line breaks. Removing spaces needs no regex.
    delimited = remove_char(
        regexp_replace(lower(block), _SENTENCE_END, f"$0{_SEPARATOR}"), " "
    )
    return evaluate_once(
        regexp_replace(delimited, rf"[^\p{{L}}\p{{N}}\n{_SEPARATOR}]", ""),
        split_passages,
    )


def _build_message_reference(message: Column, turn: Column) -> Column:
    """Build a struct that references a message and sorts in conversation order."""
    return struct(message.alias("message"), turn.alias("turn"))


def _find_quote_sources(parsed: DataFrame) -> DataFrame:
    """Return ``sources`` by quote level, shallowest first, for each message with linked quotes."""
    passages = parsed.select("message", "conv_id", "turn", inline("passages"))
    # Deduplicate to one row per passage so that repeated passages cannot fan out the join.
    originals = (
        passages.filter("level = 0")
        .groupBy("hash", col("conv_id").alias("home"))
        .agg(_build_message_reference(F.min("message"), F.min("turn")).alias("source"))
    )
    source_scores = (
        lookup_join(passages.filter("level > 0"), originals, ["hash"])
        .filter(col("conv_id").eqNullSafe(col("home")))
        .filter(col("source.message") < col("message"))
        .groupBy("message", "level", "source")
        .agg(F.sum("chars").alias("chars"))
    )
    return (
        source_scores.repartition("message")
        .groupBy("message", "level")
        .agg(F.max(struct("chars", "source"))["source"].alias("source"))
        .groupBy("message")
        .agg(sort_array(collect_list(struct("level", "source"))).alias("sources"))
    )


def _resolve_parents(parsed: DataFrame, sources: DataFrame) -> DataFrame:
    """Resolve each message's ``parent`` (always an earlier message) and ``link`` type."""
    adjacent_pairs = zip_with(
        "sources",
        F.slice("sources", 2, size("sources")),
        lambda outer, inner: struct(outer.alias("outer"), inner.alias("inner")),
    )
    inferred_parents = (
        sources.select(inline(adjacent_pairs))
        .filter(col("inner.level") == col("outer.level") + 1)
        .filter(col("inner.source") < col("outer.source"))
        .groupBy(col("outer.source.message").alias("message"))
        .agg(F.max("inner.source").alias("nested"))
    )
    predecessors = parsed.select(
        (col("message") + 1).alias("message"),
        col("conv_id").alias("home"),
        _build_message_reference(col("message"), col("turn")).alias("previous"),
    )
    parent_candidates = {
        "quote": get("sources", 0)["source"],
        "nested_quote": col("nested"),
        "sequence": when(col("conv_id").eqNullSafe(col("home")), col("previous")),
    }
    link_types = [
        when(parent.isNotNull(), link_type)
        for link_type, parent in parent_candidates.items()
    ]
    return (
        parsed.select("message", "conv_id")
        .join(predecessors, "message", "left")
        .join(sources, "message", "left")
        .join(inferred_parents, "message", "left")
        .select(
            "message",
            "sources",
            coalesce(*parent_candidates.values()).alias("parent"),
            coalesce(*link_types).alias("link"),
        )
    )


def _compute_reply_order(parent_links: DataFrame) -> DataFrame:
    """Compute each message's ``position`` and ``depth`` in a depth-first traversal of its thread.

    Uses an Euler tour with one entry and one exit node per message. Each edge depends only on a
    parent, sibling or child, and list ranking takes a logarithmic number of passes.
    """

    def entry_node(message: str) -> Column:
        return 2 * col(message)

    def exit_node(message: str) -> Column:
        return entry_node(message) + 1

    replies = parent_links.select(
        col("parent.message").alias("above"), "message"
    ).dropna()
    message_slice = int_divide("message", _ROWS_PER_SLICE)
    siblings = scan(
        replies,
        ["above"],
        ["message"],
        slice_by=message_slice,
        elder=running_max("message"),
    )
    last_children = (
        replies.groupBy("above").agg(F.max("message")).toDF("message", "youngest")
    )
    tour_edges = array(
        struct(
            entry_node("message"), coalesce(exit_node("elder"), entry_node("above"))
        ),
        struct(
            exit_node("message"), coalesce(exit_node("youngest"), entry_node("message"))
        ),
    )
    euler_tour = find_roots(
        parent_links.select("message")
        .join(siblings, "message", "left")
        .join(last_children, "message", "left")
        .select(inline(tour_edges))
        .toDF("node", "parent")
    )
    entry_steps = euler_tour.filter(col("node") % 2 == 0).select(
        int_divide("node", 2).alias("message"), "root", col("depth").alias("step")
    )
    step_slice = int_divide("step", _ROWS_PER_SLICE)
    ranked = scan(
        entry_steps, ["root"], ["step"], slice_by=step_slice, position=total(lit(1))
    )
    # Each previously visited message adds two steps, except ancestors, which are not yet exited.
    return ranked.select(
        "message", "position", (2 * col("position") - col("step")).alias("depth")
    )
