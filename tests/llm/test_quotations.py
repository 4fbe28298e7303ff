"""Tests for reconstructing threads from quoted text. All messages are synthetic."""

import random
import textwrap
from datetime import UTC, datetime

from pyspark.sql.functions import lit

from tabscore.cluster import create_local_df
from tabscore.llm.expressions import let
from tabscore.llm.quotations import (
    build_conversations,
    extract_unquoted_text,
    parse_lines,
)
from tests.llm.support import LONG_TEXT, generate_text, with_conflicting_columns
from tests.support import assert_same_rows

MESSAGE_SCHEMA = "message_id long, sent_at long, role string, text string"


def quote_lines(text, prefix="> "):
    return textwrap.indent(text, prefix, lambda _: True)


def test_parses_quote_depths_and_attribution_lines(spark):
    text = (
        "On Monday, Kim wrote:\r\n\r\n> Am 1.2. schrieb Sam:\n>> old\n > > > older\n"
        "\nAs I wrote:\n1 > 0"
    )
    lines = parse_lines(lit(text))
    parsed_lines, unquoted_text = (
        spark.range(1).select(lines, let(lines, extract_unquoted_text)).first()
    )
    assert [tuple(line) for line in parsed_lines if line.body] == [
        (2, "old"),
        (3, "older"),
        (0, "As I wrote:"),
        (0, "1 > 0"),
    ]
    assert unquoted_text == "As I wrote:\n1 > 0"


def test_reconstructs_threads_in_depth_first_order(spark, checkpointed_plans):
    """Cover a long reply chain, a message with a third of all replies, and a shared signature."""
    rng, parents, rows = random.Random(3), {}, []
    bodies = [
        f"{generate_text(index, 3)}\nSent from a made-up telephone."
        for index in range(150)
    ]
    for index in range(150):
        candidate_parents = [None, 0, 0, rng.randrange(index or 1)]
        parents[index] = parent = (
            None
            if index == 0
            else index - 1 if index < 40 else rng.choice(candidate_parents)
        )
        text = bodies[index]
        if parent is not None:
            excerpt = ". ".join(generate_text(parent, 3).split(". ")[index % 3 :])
            grandparent_quote = (
                quote_lines(bodies[parents[parent]]) + "\n"
                if parents[parent] is not None
                else ""
            )
            text = f"Kim wrote:\n{quote_lines(grandparent_quote + textwrap.fill(excerpt.upper(), 30), '>')}\n\n{text}"
        rows.append((1000 - index, index, "user", text))

    def walk_thread(index, depth):
        yield index, depth
        for child in (child for child in parents if parents[child] == index):
            yield from walk_thread(child, depth + 1)

    expected = [
        (1000 - root, position, depth, 1000 - index, bodies[index])
        for root in parents
        if parents[root] is None
        for position, (index, depth) in enumerate(walk_thread(root, 0))
    ]
    conversations_df = build_conversations(
        create_local_df(spark, rng.sample(rows, len(rows)), MESSAGE_SCHEMA)
    )
    columns = ["conversation_id", "position", "reply_depth", "message_id", "text"]
    assert_same_rows(conversations_df.select(*columns), expected)
    plans = checkpointed_plans(conversations_df)
    assert not any(
        keyword in plans
        for keyword in ("Python", "Arrow", "Cartesian", "SinglePartition")
    )


def test_shared_signature_does_not_link_reply_to_latest_sender(spark):
    signed_texts = [
        f"{generate_text(message_id, 1)}\n{generate_text(50, 4)}"
        for message_id in range(6)
    ]
    texts = [*signed_texts, *(f"{quote_lines(text)}\nThanks." for text in signed_texts)]
    rows = [
        (message_id, message_id, "user", text) for message_id, text in enumerate(texts)
    ]
    conversations_df = build_conversations(create_local_df(spark, rows, MESSAGE_SCHEMA))
    expected = [
        (message_id, message_id - 6 if message_id >= 6 else None)
        for message_id in range(12)
    ]
    assert_same_rows(conversations_df.select("message_id", "parent_id"), expected)


def test_parent_ids_match_brute_force(spark):
    rng = random.Random(4)
    line_pool = [chr(97 + index) * (4 + index % 5 * 4) for index in range(24)]

    def sample_lines():
        return sorted(set(rng.choices(line_pool, range(1, 25), k=rng.randrange(7))))

    messages = [[sample_lines() for _ in range(3)] for _ in range(300)]
    rows, expected = [], []
    for index, lines_by_depth in enumerate(messages):
        lines = (
            f"{'>' * depth}{line}."
            for depth in (2, 1, 0)
            for line in lines_by_depth[depth]
        )
        rows.append((index, index // 2, "user", "\n".join(lines)))
        matches = [
            (-depth, matched_chars, source_id, depth)
            for depth in (1, 2)
            for source_id in range(index)
            if (
                matched_chars := sum(
                    len(line)
                    for line in lines_by_depth[depth]
                    if line in messages[source_id][0]
                )
            )
            and matched_chars >= min(20, sum(map(len, lines_by_depth[depth])))
        ]
        expected.append((index, *max(matches, default=[None] * 4)[2:]))
    conversations_df = build_conversations(create_local_df(spark, rows, MESSAGE_SCHEMA))
    assert_same_rows(
        conversations_df.select("message_id", "parent_id", "quote_depth"), expected
    )


def test_handles_edge_case_messages(spark):
    first_text = generate_text(1, 2)
    second_text = generate_text(2, 2)
    rows = [
        (1, None, None, first_text),
        (2, 5, "user", first_text),
        (3, 5, "user", quote_lines(first_text) + "\nA tie in time goes by id."),
        (3, 5, "user", quote_lines(first_text) + "\nA tie in time goes by id."),
        (
            4,
            4,
            "user",
            quote_lines(f"{quote_lines(first_text)}\nThis message is lost. Yes.")
            + "\nGrandchild.",
        ),
        (5, 6, "user", None),
        (6, 2, "user", "Yes."),
        (7, 7, "user", f"{quote_lines(second_text)}\n{second_text}"),
        (None, 1, "user", second_text),
        (8, 8, "user", LONG_TEXT),
        (9, 9, "user", quote_lines(LONG_TEXT.rsplit(". ", 1)[1])),
        (10, 10, "user", "> yes\nShort, but quoted whole."),
    ]
    conversations_df = build_conversations(
        with_conflicting_columns(create_local_df(spark, rows, MESSAGE_SCHEMA))
    )
    expected = [
        (1, None, None, first_text),
        (2, None, None, first_text),
        (3, 2, 1, "A tie in time goes by id."),
        (4, 1, 2, "Grandchild."),
        (5, None, None, ""),
        (6, None, None, "Yes."),
        (7, None, None, second_text),
        (8, None, None, LONG_TEXT),
        (9, 8, 1, ""),
        (10, 6, 1, "Short, but quoted whole."),
    ]
    assert_same_rows(
        conversations_df.select("message_id", "parent_id", "quote_depth", "text"),
        expected,
    )


def test_links_messages_only_within_same_scope(spark):
    posts = [
        ("a", generate_text(1)),
        ("b", generate_text(1)),
        ("a", quote_lines(generate_text(1))),
        (None, quote_lines(generate_text(1))),
    ]
    rows = [
        (message_id, datetime(2025, 1, 1 + message_id, tzinfo=UTC), "user", *post)
        for message_id, post in enumerate(posts)
    ]
    schema = (
        "message_id long, sent_at timestamp, role string, forum string, text string"
    )
    conversations_df = build_conversations(
        create_local_df(spark, rows, schema), scope="forum"
    )
    assert_same_rows(
        conversations_df.select("message_id", "conversation_id"),
        [(0, 0), (1, 1), (2, 0), (3, 3)],
    )


def test_empty_input_returns_no_rows(spark):
    assert build_conversations(create_local_df(spark, [], MESSAGE_SCHEMA)).isEmpty()
