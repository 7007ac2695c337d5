"""Test conversation reconstruction from quoted text alone. All messages and names are synthetic."""

import random
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from homeward.llm.quotations import build_chats, link_quotations, quote_levels
from homeward.llm.reply_order import with_reply_order
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import collect_sorted_rows, table

SCHEMA = "forum string, message_id long, role string, text string"
THREAD_POSITION_COLUMNS = (
    "message_id",
    "parent_id",
    "conversation_id",
    "position",
    "depth",
)
THREAD = [
    ("pets", 1, "user", "Which food suits\nan old cat?\nAnd how much?"),
    (
        "pets",
        2,
        "assistant",
        "At 10:30, Kim wrote:\n\n> which FOOD suits an old\n> cat?  And how much?\nWet food.",
    ),
    ("pets", 3, "assistant", "Two small meals.\r\n\r\n> And how much?"),
    (
        "pets",
        4,
        "user",
        "> > Which food suits\n>> an old cat?\n>> And how much?\n>\n> Wet food.\n\nWhich brand?",
    ),
    ("pets", 5, "user", "> Nobody wrote this.\nA new topic: 2 > 1."),
    ("cars", 6, "user", "> Wet food.\nWrong forum."),
]


def test_parse_quote_levels():
    assert quote_levels("Ana escribió:\n> a\n> > b\n>>>c\nd > e\nShe wrote:\nf") == [
        (0, ""),
        (1, " a"),
        (2, " b"),
        (3, "c"),
        (0, "d > e"),
        (0, "She wrote:"),
        (0, "f"),
    ]


@pytest.mark.parametrize(
    "text, expected",
    [
        (
            '[QUOTE="Kim, post: 7"][quote]a[/quote]b[/QUOTE]c',
            [(2, "a"), (1, "b"), (0, "c")],
        ),
        (
            "Kim wrote:\n[quote author=Kim]\n> a\nb\n[/quote]\nc",
            [(2, "a"), (1, "b"), (0, "c")],
        ),
        ("> a[quote]b[/quote]c\nd", [(1, "a"), (2, "b"), (1, "c"), (0, "d")]),
        ("> [quote]> a\n> > b[/quote]c\nd", [(3, "a"), (3, "b"), (1, "c"), (0, "d")]),
        ("[/quote] a [quote] b [quotes]", [(0, "[/quote] a [quote] b [quotes]")]),
        ("type [quote], so: [quote]a[/quote]", [(0, "type [quote], so:"), (1, "a")]),
        (
            "c\n--Original Message--\nTo: Kim\nCc:\n\nPS: b\n--Mensaje original--\na",
            [(0, "c"), (1, "PS: b"), (2, "a")],
        ),
        (
            "> b\n> --- Original Message ---\n> From: Kim\n\n> a\nc\n> d",
            [(1, "b"), (2, "a"), (0, "c"), (1, "d")],
        ),
        ("> -- Original Message --\n> From: Kim\nNote: c", [(0, "Note: c")]),
        (
            "The original message -- as sent -- is lost",
            [(0, "The original message -- as sent -- is lost")],
        ),
    ],
)
def test_bbcode_tags_and_separators_add_to_quote_prefix_depth(text, expected):
    assert [
        (level, line.strip()) for level, line in quote_levels(text) if line.strip()
    ] == expected


def make_prefix_quoted_reply(quoted, own):
    return "".join(f"> {line}\n" for line in quoted.splitlines()) + own


def make_bbcode_reply(quoted, own):
    return f"[quote=Kim]{quoted}[/quote]{own}"


def make_top_posted_reply(quoted, own):
    return f"{own}\n\n-----Original Message-----\nFrom: Kim\n\n{quoted}"


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [make_prefix_quoted_reply, make_bbcode_reply, make_top_posted_reply]
        ),
        max_size=8,
    )
)
def test_each_reply_adds_one_quote_level_across_mixed_styles(reply_builders):
    text = "turn 0"
    for turn, make_reply in enumerate(reply_builders, start=1):
        text = make_reply(text, f"turn {turn}")
    levels = {line.strip(): level for level, line in quote_levels(text) if line.strip()}
    assert levels == {
        f"turn {turn}": len(reply_builders) - turn
        for turn in range(len(reply_builders) + 1)
    }


def test_links_thread_with_mixed_quote_styles(spark):
    second = "[quote=Kim]Which food?[/quote]Wet food."
    third = f"Which brand?\n\n-----Original Message-----\nFrom: Ana\nSubject: Food\n\n{second}"
    fourth = "".join(f"> {line}\n" for line in third.splitlines()) + "Any."
    rows = [
        ("pets", i, "user", text)
        for i, text in enumerate(["Which food?", second, third, fourth])
    ]
    assert collect_sorted_rows(
        link_quotations(table(spark, rows, SCHEMA)),
        "message_id",
        "parent_id",
        "quote_levels",
        "text",
    ) == [
        (0, None, 0, "Which food?"),
        (1, 0, 1, "Wet food."),
        (2, 1, 2, "Which brand?"),
        (3, 2, 3, "Any."),
    ]


def test_example_thread_produces_expected_links_and_chats(spark, either_plan):
    linked_df = link_quotations(table(spark, THREAD, SCHEMA))
    assert collect_sorted_rows(
        linked_df, *THREAD_POSITION_COLUMNS, "quote_levels", "text"
    ) == [
        (1, None, 1, 0, 0, 0, THREAD[0][3]),
        (2, 1, 1, 1, 1, 1, "Wet food."),
        (3, 1, 1, 3, 1, 1, "Two small meals."),
        (4, 2, 1, 2, 2, 2, "Which brand?"),
        (5, None, 5, 0, 0, 1, "A new topic: 2 > 1."),
        (6, None, 6, 0, 0, 1, "Wrong forum."),
    ]
    assert collect_sorted_rows(
        build_chats(linked_df, turns_per_chat=3).filter("conversation_id = 1"),
        "part",
        "messages",
    ) == [
        (
            0,
            [
                ("user", THREAD[0][3]),
                ("assistant", "Wet food."),
                ("user", "Which brand?"),
            ],
        ),
        (1, [("assistant", "Two small meals.")]),
    ]


def test_reply_order_is_depth_first_for_deep_wide_and_random_trees(spark):
    rng = random.Random(2)
    parents = {i: i - 1 for i in range(1, 150)} | dict.fromkeys(range(201, 600), 200)
    parents |= {i: rng.randrange(1000, i) for i in range(1010, 1400)}
    replies = defaultdict(list)
    for message, parent in parents.items():
        replies[parent].append(message)

    def traverse_preorder(message, depth):
        return [
            (message, depth),
            *(
                entry
                for reply in replies[message]
                for entry in traverse_preorder(reply, depth + 1)
            ),
        ]

    roots = set(parents.values()) - set(parents)
    expected = [
        (message_id, root, depth, position)
        for root in roots
        for position, (message_id, depth) in enumerate(traverse_preorder(root, 0))
        if depth
    ]
    ordered_df = with_reply_order(
        table(spark, parents.items(), "message long, parent long").selectExpr(
            "*", "0 AS scope"
        )
    )
    assert collect_sorted_rows(
        ordered_df, "message", "root", "depth", "position"
    ) == sorted(expected)


def test_repeated_phrase_links_to_earliest_message(spark):
    rows = [("f", i, "user", "> Thanks!\n\nThanks!") for i in range(500)]
    expected = [(0, None, 0, 0, 0), *((i, 0, 0, i, 1) for i in range(1, 500))]
    assert (
        collect_sorted_rows(
            link_quotations(table(spark, rows, SCHEMA)), *THREAD_POSITION_COLUMNS
        )
        == expected
    )


def test_edge_case_rows(spark):
    long_text = "\n".join(generate_text(i, 12) for i in range(10_000))
    rows = [
        (None, None, None, "aaa"),
        (None, 1, "user", "bbb\n\n> ccc"),
        (None, 2, "user", "> aaa\n\n> bbb\n\nccc"),
        (None, 2, "user", "> aaa\n\n> bbb\n\nccc"),
        (None, 3, "user", "> aaa"),
        ("f", 4, "user", None),
        ("f", 5, "user", ""),
        ("f", 5, "user", long_text),
        ("f", 6, "user", f"> {long_text.splitlines()[-1]}\nagreed"),
    ]
    assert collect_sorted_rows(
        link_quotations(with_conflicting_columns(table(spark, rows, SCHEMA))),
        *THREAD_POSITION_COLUMNS,
        "text",
    ) == [
        (None, None, None, 0, 0, "aaa"),
        (1, None, 1, 0, 0, "bbb"),
        (2, 1, 1, 1, 1, "ccc"),
        (2, 1, 1, 1, 1, "ccc"),
        (3, None, None, 1, 1, ""),
        (4, None, 4, 0, 0, ""),
        (5, None, 5, 0, 0, ""),
        (5, None, 5, 0, 0, long_text),
        (6, 5, 5, 1, 1, "agreed"),
    ]


def test_empty_table(spark):
    assert link_quotations(table(spark, [], SCHEMA)).collect() == []
