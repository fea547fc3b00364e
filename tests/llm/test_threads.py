"""Tests for message thread reconstruction. All messages are synthetic."""

from evenkeel.llm.threads import format_conversations, link_replies
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, make_df

DDL = "message_id long, sent_at long, role string, text string"


def test_links_replies_to_parents_and_strips_quoted_text(spark):
    rows = [
        (1, 10, "user", "How do I bake bread? My oven is small.\n\nThanks."),
        (2, 11, "user", "Is it going to rain today?\n\nThanks."),
        (
            3,
            12,
            "assistant",
            "On Monday, Ann wrote:\r\n\r\n> HOW do I\r\n> bake bread?\r\nUse flour and water.",
        ),
        (
            4,
            13,
            "user",
            "Which flour?\n\nBen wrote:\n> Ann wrote:\n> > How do I bake bread?\n> Use flour and water.",
        ),
        (5, 14, None, "> A message that was lost.\n>> Which flour?\nRye."),
        (6, 15, "assistant", "> My oven is small.\nHalve it.\n> Thanks.\nWelcome."),
        (
            7,
            16,
            "user",
            "> Nobody ever said this long thing. Thanks.\nShe wrote:\nwho knows.",
        ),
    ]
    turns = link_replies(
        with_conflicting_columns(make_df(spark, DDL, rows), "node", "position", "lines")
    )
    assert to_multiset(turns) == to_multiset(
        [
            (1, 1, 1, None, 0, "user", rows[0][3]),
            (2, 1, 2, None, 0, "user", rows[1][3]),
            (1, 2, 3, 1, 1, "assistant", "Use flour and water."),
            (1, 3, 4, 3, 2, "user", "Which flour?"),
            (1, 4, 5, 4, 3, None, "Rye."),
            (1, 5, 6, 1, 1, "assistant", "Halve it.\nWelcome."),
            (7, 1, 7, None, 0, "user", "She wrote:\nwho knows."),
        ]
    )
    parts = index_by_id(
        format_conversations(turns, "%s: %s|", turns_per_part=3).filter(
            "thread_id = 1"
        ),
        "part",
    )
    assert parts[0]["message_ids"] == [1, 3, 4] and parts[0]["parent_ids"] == [
        None,
        1,
        3,
    ]
    assert parts[1]["transcript"] == "user: Rye.|assistant: Halve it.\nWelcome.|"


def test_handles_long_reply_chain_and_high_frequency_passage(spark, either_join):
    rows = [
        (i, i, "user", f"> {generate_text(i - 1, 8)}\n{generate_text(i, 8)}")
        for i in range(1, 41)
    ]
    for i in range(100, 400, 2):
        rows += [
            (i, i, "user", "Hello there."),
            (i + 1, i, "assistant", f"> Hello there.\nAnswer {i}."),
        ]
    expected = [(i, 1, i) for i in range(1, 41)] + [
        (i, i - i % 2, 1 + i % 2) for i in range(100, 400)
    ]
    assert to_multiset(
        link_replies(make_df(spark, DDL, rows)), "message_id", "thread_id", "position"
    ) == to_multiset(expected)


def test_handles_edge_cases_and_empty_input(spark):
    rows = [
        (None, None, None, "First words."),
        *[(1, 5, "user", "> First words.\nFirst words.")] * 2,
    ]
    rows += [
        (10 + i, None, "user", text)
        for i, text in enumerate([*EDGE_CASE_TEXTS, ">" * 50_000 + " deep"])
    ]
    messages = make_df(spark, DDL, rows)
    expected = [(None, None, 0), (1, None, 1)] + [
        (row[0], row[0], 0) for row in rows[3:]
    ]
    assert to_multiset(
        link_replies(messages), "message_id", "thread_id", "depth"
    ) == to_multiset(expected)
    assert format_conversations(link_replies(messages.limit(0))).isEmpty()
