"""Tests for reconstructing reply threads from quotes. All chat turns are synthetic."""

import random
import textwrap

import pytest
from pyspark.sql.functions import lit

from fleetledger.llm import quotations
from fleetledger.scratch import materialize
from tests.builders import values
from tests.llm.corpus import CLASHING_COLUMNS, generate_text

CODE_MESSAGE = "Try this:\n```\n>>> 1 + 1\n2\n```"
LONG_TEXT = generate_text(1, 100_000)
CONVERSATIONS = {
    1: [
        "Shall we meet on Monday? The small room is free.",
        "Does anyone know the door code?",
        "On 3 May, Ann wrote:\r\n> the small ROOM\r\n> is free!\r\n\r\nIt is too small for us.",
        "> Does anyone know the door code?\nAsk at the desk.",
        "Take the hall then.\n\n> > Shall we meet on Monday?\n> It is too small for us.",
        "> Nobody ever said this.\nWho said that?",
    ],
    2: [
        "The first proposal.",
        "An unrelated remark.",
        "I support it fully.",
        ">> The first proposal.\n> I support it fully.\nSo do I.",
    ],
    3: [CODE_MESSAGE, None, "", "> Shall we meet on Monday?"],
    4: [
        LONG_TEXT,
        "Same words here.",
        "Same words here.",
        f"> {LONG_TEXT}\nToo long.",
        "> Same words here.",
    ],
    6: [
        "会议改到星期一下午举行。请准时参加。",
        "A heading without a stop\n\nThe word is hyphenated here. More follows.",
        "> 会议改到星期\n> 一下午举行。\n好的。",
        "> The word is hyphen-\n> ated here.\nIndeed.",
        "> A heading\n> without a stop\n>\n> [cut]\nWhy?",
    ],
    None: ["No conversation.", "> No conversation.\nNone."],
}


def make_messages_df(spark, rows):
    df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    return df.withColumns({name: lit("needless") for name in CLASHING_COLUMNS})


@pytest.fixture(scope="module")
def threads(spark):
    rows = [
        (conv_id, turn, "user", text)
        for conv_id, texts in CONVERSATIONS.items()
        for turn, text in enumerate(texts)
    ]
    tied_rows = [
        (5, None, None, "last"),
        (5, 1, "user", "one"),
        (5, 1, "user", "other"),
    ]
    return materialize(
        quotations.link_quotations(make_messages_df(spark, rows + rows + tied_rows))
    )


def test_links_replies_to_quoted_messages(threads):
    columns = ["position", "turn", "parent_turn", "link", "depth", "text"]
    assert values(threads.filter("conv_id = 1"), *columns) == [
        (0, 0, None, None, 0, CONVERSATIONS[1][0]),
        (1, 1, 0, "sequence", 1, CONVERSATIONS[1][1]),
        (2, 3, 1, "quote", 2, "Ask at the desk."),
        (3, 2, 0, "quote", 1, "It is too small for us."),
        (4, 4, 2, "quote", 2, "Take the hall then."),
        (5, 5, 4, "sequence", 3, "Who said that?"),
    ]
    nested_reply = threads.filter("conv_id = 1 AND turn = 4").first()
    assert (nested_reply.quote_levels, nested_reply.quotes) == (2, [(1, 2), (2, 0)])


def test_infers_parent_of_message_without_quotes_from_nested_quote(threads):
    assert values(
        threads.filter("conv_id = 2 AND turn > 1"), "parent_turn", "link"
    ) == [(0, "nested_quote"), (2, "quote")]


def test_matches_quotes_wrapped_mid_word_or_truncated_after_paragraph(threads):
    assert values(
        threads.filter("conv_id = 6 AND turn > 1"), "turn", "parent_turn", "link"
    ) == [(2, 0, "quote"), (3, 1, "quote"), (4, 1, "quote")]


def test_code_empty_text_and_cross_conversation_quotes_create_no_quote_links(threads):
    assert values(threads.filter("conv_id = 3"), "turn", "link", "text") == [
        (0, None, CODE_MESSAGE),
        (1, "sequence", ""),
        (2, "sequence", ""),
        (3, "sequence", ""),
    ]


def test_handles_long_texts_duplicates_ties_and_nulls(threads):
    replies_df = threads.filter("conv_id = 4 AND turn > 2")
    assert values(replies_df, "turn", "parent_turn") == [(3, 0), (4, 1)]
    assert values(threads.filter("conv_id = 5"), "position", "turn") == [
        (0, 1),
        (1, 1),
        (2, None),
    ]
    assert values(threads.filter("conv_id IS NULL"), "turn", "link") == [
        (0, None),
        (1, "quote"),
    ]


def test_renders_conversations_in_parts(threads):
    rendered_df = quotations.render_conversations(
        threads, "{role}: {text}|", messages_per_part=3
    )
    assert values(rendered_df.filter("conv_id = 2"), "part", "text") == [
        (
            0,
            "user: The first proposal.|user: An unrelated remark.|user: I support it fully.|",
        ),
        (1, "user: So do I.|"),
    ]


def test_orders_random_reply_tree_depth_first(spark, monkeypatch, many_slices):
    monkeypatch.setattr(quotations, "_ROWS_PER_SLICE", 7)
    rng = random.Random(0)
    parents = {turn: rng.randrange(turn) for turn in range(1, 60)}

    def walk_depth_first(turn, depth):
        yield turn, parents.get(turn), depth
        for reply in (child for child, parent in parents.items() if parent == turn):
            yield from walk_depth_first(reply, depth + 1)

    def format_quote(turn):
        return textwrap.indent(textwrap.fill(generate_text(turn, 30), 40), "> ")

    rows = [
        (0, turn, "user", f"{format_quote(parent)}\n{generate_text(turn, 30)}")
        for turn, parent in parents.items()
    ]
    linked_df = quotations.link_quotations(
        make_messages_df(spark, [(0, 0, "user", generate_text(0, 30)), *rows])
    )
    assert values(linked_df, "position", "turn", "parent_turn", "depth") == [
        (position, *node) for position, node in enumerate(walk_depth_first(0, 0))
    ]


def test_empty_input_returns_no_rows(spark):
    assert quotations.link_quotations(make_messages_df(spark, [])).collect() == []
