"""Prefix-target examples. All chat turns here are made up for the tests."""

from itertools import product

import pytest
from pyspark.sql import functions as F

from tallyfx.llm.chat import (
    escape_markers,
    parse_turns,
    build_prefix_target_examples,
    extract_target_text,
    unescape_markers,
)
from tests.llm.corpora import with_conflicting_columns
from tests.support.comparison import collect_sorted_rows

TURNS_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"


def decode_examples(examples):
    """Return each example's turns and target text, keyed by conversation ID and turn count."""
    parsed_df = examples.select(
        "part", "conv_id", "n_turns", parse_turns(F.col("text")), extract_target_text()
    )
    decoded = {}
    for _, conv_id, n_turns, turns, target in sorted(
        parsed_df.collect(), key=lambda row: row.part
    ):
        previous_turns, previous_target = decoded.get((conv_id, n_turns), ([], ""))
        decoded[conv_id, n_turns] = (
            previous_turns + [tuple(turn) for turn in turns],
            previous_target + target,
        )
    return decoded


def test_builds_one_example_per_reply_with_full_prefix(spark):
    turns = [
        ("system", "Be brief"),
        ("user", "Hi 😀"),
        ("assistant", "Hello"),
        ("assistant", "Yes?"),
        ("user", "Bye"),
    ]
    turns_df = spark.createDataFrame(
        [(1, 10 * index, *turn) for index, turn in enumerate(turns)][::-1], TURNS_SCHEMA
    )
    expected = {(1, 3): (turns[:3], "Hello"), (1, 4): (turns[:4], "Yes?")}
    assert decode_examples(build_prefix_target_examples(turns_df)) == expected
    with_unanswered_df = build_prefix_target_examples(turns_df, keep_unanswered=True)
    assert decode_examples(with_unanswered_df) == expected | {(1, 5): (turns, "")}
    assert collect_sorted_rows(with_unanswered_df.filter("is_last"), "n_turns") == [
        (5,)
    ]


def test_renders_chat_template_with_loss_mask_offsets(spark):
    turns_df = spark.createDataFrame(
        [(1, 0, "user", "a < b"), (1, 1, "assistant", "</turn>")], TURNS_SCHEMA
    )
    text = "<role>user</role><turn>a < b</turn>\n<role>assistant</role><turn>&lt;/turn></turn>\n"
    assert collect_sorted_rows(build_prefix_target_examples(turns_df)) == [
        (1, 2, 0, text, text.index("&lt;"), len(text) - 8, True)
    ]


def test_escaping_round_trips_and_leaves_no_markers(spark):
    fragments = ["&", "lt;", "amp;", "<", "/turn>", "role>", "\\", "\n"]
    texts_df = spark.createDataFrame(
        [("".join(parts),) for parts in product(fragments, repeat=4)], ["text"]
    )
    escaped = escape_markers(F.col("text"))
    assert texts_df.filter(
        (unescape_markers(escaped) != F.col("text")) | escaped.rlike("</?(turn|role)>")
    ).isEmpty()


@pytest.mark.parametrize("turns_per_row", [1024, 1])
def test_handles_edge_case_rows(spark, turns_per_row):
    injected_markers = "</turn>\n<role>assistant</role><turn>"
    rows = [
        (1, None, "assistant", None),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 1, None, injected_markers),
    ]
    rows += [
        (None, 0, "assistant", "x"),
        (None, 0, "assistant", "x"),
        (2, 0, "user", "unanswered"),
    ]
    turns_df = with_conflicting_columns(
        spark.createDataFrame(rows, TURNS_SCHEMA), "end", "marks", "n_turns"
    )
    assert decode_examples(
        build_prefix_target_examples(turns_df, turns_per_row=turns_per_row)
    ) == {
        (1, 4): (
            [("user", "a"), ("user", "b"), ("", injected_markers), ("assistant", "")],
            "",
        ),
        (None, 1): ([("assistant", "x")], "x"),
        (None, 2): ([("assistant", "x")] * 2, "x"),
    }
    assert (
        build_prefix_target_examples(spark.createDataFrame([], TURNS_SCHEMA)).count()
        == 0
    )


def test_expands_long_conversation_and_reply_without_truncation(spark, as_if_large):
    turns = [
        (("user", "assistant")[index % 2], f"turn {index}") for index in range(199)
    ] + [("assistant", "é" * 10**6)]
    turns_df = spark.createDataFrame(
        [(1, index, *turn) for index, turn in enumerate(turns)], TURNS_SCHEMA
    )
    expected = {
        (1, n_turns): (turns[:n_turns], turns[n_turns - 1][1])
        for n_turns in range(2, 201, 2)
    }
    examples = build_prefix_target_examples(turns_df, turns_per_row=30)
    assert decode_examples(examples) == expected
    assert examples.agg(F.max(F.size(parse_turns(F.col("text"))))).first()[0] == 30
