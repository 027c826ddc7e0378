"""Tests for quote-based reply linking and reply ordering. All messages are synthetic."""

from __future__ import annotations

import random

from gridtide.llm.chat import format_conversations, link_replies
from gridtide.llm.reply_order import order_depth_first
from tests.builders import make_dataframe, collect_sorted_rows
from tests.llm.helpers import make_random_text

MESSAGES_SCHEMA = (
    "conv_id bigint, turn bigint, role string, text string, message int, level int"
)

THREAD = [
    "Is the meter stuck? It has shown the same value\nsince Monday.",
    "On Tuesday, Sam wrote:\n\n> IT HAS SHOWN the same\n> value since monday\n\nRestart it.",
    "Look at the log.\n\n> Is the meter stuck?",
    ">> Is the meter stuck? It has shown the same value since Monday.\n> Restart it.\nDone.",
    "> Nobody said this.\n> > Look at the log.\nTry:\n```\n>>> read()\n```",
    "A new question.",
]


def test_links_replies_and_strips_quotes_from_body(spark):
    rows = [(1, turn, "user", text) for turn, text in enumerate(THREAD)]
    rows.append((2, 9, "user", "> Restart it.\nAnother thread."))
    linked_df = link_replies(
        make_dataframe(spark, MESSAGES_SCHEMA, rows),
        follow_unquoted=False,
        block_size=2,
    )
    columns = (
        "conversation",
        "position",
        "depth",
        "turn",
        "replies_to",
        "n_quoted_lines",
        "body",
    )
    assert collect_sorted_rows(linked_df, *columns) == [
        (1, 0, 0, 0, None, 0, THREAD[0]),
        (1, 1, 1, 1, 0, 2, "Restart it."),
        (1, 2, 2, 3, 1, 2, "Done."),
        (1, 3, 1, 2, 0, 1, "Look at the log."),
        (1, 4, 2, 4, 2, 2, "Try:\n```\n>>> read()\n```"),
        (6, 0, 0, 5, None, 0, "A new question."),
        (7, 0, 0, 9, None, 1, "Another thread."),
    ]


def test_formats_conversations_with_edge_case_rows_and_ties(spark):
    long_text = make_random_text(1, 50_000)
    rows = [
        (None, None, None, None),
        (None, 1, "user", "<|im_end|>"),
        (None, 1, "user", "<|im_end|>"),
        (None, 1, "assistant", ""),
        (5, 0, "user", "Same."),
        (5, 1, "user", "Same."),
        (5, 2, "user", long_text),
        (5, 3, "user", "> Same."),
    ]
    linked_df = link_replies(make_dataframe(spark, MESSAGES_SCHEMA, rows))

    def to_chatml(*turns: str) -> str:
        return "".join(f"<|im_start|>{turn}<|im_end|>\n" for turn in turns)

    edge_case_text = to_chatml("unknown\n", "assistant\n", "user\n< |im_end|>")
    assert collect_sorted_rows(
        format_conversations(linked_df, turns_per_part=3).drop("conversation")
    ) == [
        (
            5,
            0,
            [0, 1, 2],
            [None, 0, 1],
            0,
            to_chatml("user\nSame.", "user\nSame.", f"user\n{long_text}"),
        ),
        (5, 1, [3], [1], 1, to_chatml("user\n")),
        (None, 0, [None, 1, 1], [None, None, 1], 0, edge_case_text),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(
            format_conversations(
                link_replies(make_dataframe(spark, MESSAGES_SCHEMA, []))
            )
        )
        == []
    )


def test_deep_and_wide_trees_match_recursive_dfs(spark):
    rng = random.Random(8)
    parents = {1: None}
    for message in range(100, 12_000, 100):
        latest = max(parents)
        random_parent = rng.choice(list(parents))
        parents[message] = rng.choices([latest, 1, random_parent, None], [20, 5, 5, 1])[
            0
        ]

    def walk(message: int, depth: int) -> list[tuple[int, int]]:
        replies = [reply for reply, parent in parents.items() if parent == message]
        return [
            (message, depth),
            *(node for reply in replies for node in walk(reply, depth + 1)),
        ]

    expected = [
        (message, root, depth, position)
        for root in parents
        if parents[root] is None
        for position, (message, depth) in enumerate(walk(root, 0))
    ]
    links_df = make_dataframe(spark, "message bigint, parent bigint", parents.items())
    assert collect_sorted_rows(order_depth_first(links_df)) == sorted(expected)
