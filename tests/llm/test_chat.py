"""Test that each reply yields one example and that chat formatting round-trips. All conversations are synthetic."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from footfall.llm.chat import (
    TURNS_PER_PART,
    ChatTemplate,
    assemble_examples,
    expand_replies,
)
from tests.comparing import collect_sorted

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string, part string, position string"


def format_chatml(*turns: tuple[str, str]) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def collect_examples(parts_df) -> dict:
    """Return (full text, trainable text) keyed by (conv_id, n_turns)."""
    parts_by_example = defaultdict(list)
    for row in sorted(parts_df.collect(), key=lambda row: row.part):
        parts_by_example[row.conv_id, row.n_turns].append(row)
    for rows in parts_by_example.values():
        assert [row.part for row in rows] == list(range(rows[0].n_parts))
        assert all(row.loss_start is None for row in rows[:-1])

    def get_trainable_text(row):
        return (
            None
            if row.loss_start is None
            else row.text[row.loss_start :][: row.loss_length]
        )

    return {
        key: ("".join(row.text for row in rows), get_trainable_text(rows[-1]))
        for key, rows in parts_by_example.items()
    }


def test_only_last_reply_of_each_prefix_is_trainable(frame):
    chat = [
        ("system", "Be brief."),
        ("user", "Hi 😀"),
        ("assistant", "Hello"),
        ("assistant", "Yes?"),
        ("user", "Bye"),
    ]
    rows = [(1, i, *turn, "x", "x") for i, turn in enumerate(chat)] + [
        (2, 0, "user", "Anyone?", "x", "x")
    ]
    replies = {
        (1, 3): (format_chatml(*chat[:3]), "Hello"),
        (1, 4): (format_chatml(*chat[:4]), "Yes?"),
    }
    assert collect_examples(expand_replies(frame(TURNS_SCHEMA, rows[::-1]))) == replies
    unanswered = {
        (1, 5): (format_chatml(*chat), None),
        (2, 1): (format_chatml(("user", "Anyone?")), None),
    }
    assert (
        collect_examples(
            expand_replies(frame(TURNS_SCHEMA, rows), keep_unanswered=True)
        )
        == replies | unanswered
    )


def test_skewed_conversation_is_split_into_parts(frame, as_if_large):
    chat = [("assistant" if i % 2 else "user", f"text {i}") for i in range(120)]
    rows = [(7, i, *turn, None, None) for i, turn in enumerate(chat)] + [
        (8, 0, "assistant", "", "", "")
    ] * 30
    parts_df = expand_replies(frame(TURNS_SCHEMA, rows), turns_per_part=7)
    expected = {
        (7, n): (format_chatml(*chat[:n]), chat[n - 1][1]) for n in range(2, 121, 2)
    }
    assert collect_examples(parts_df) == expected | {
        (8, n): (format_chatml(("assistant", "")) * n, "") for n in range(1, 31)
    }
    assert max(row.text.count("<|im_end|>") for row in parts_df.collect()) == 7


def test_multi_part_examples_are_assembled_with_all_turns(frame):
    chat = [
        ("assistant" if i % 2 else "user", f"😀 {i}")
        for i in range(2 * TURNS_PER_PART + 3)
    ]
    parts_df = expand_replies(
        frame(TURNS_SCHEMA, [(7, i, *turn) for i, turn in enumerate(chat)]),
        keep_unanswered=True,
    )
    examples_df = assemble_examples(parts_df).selectExpr(
        "n_turns", "text", "substr(text, loss_start + 1, loss_length)"
    )
    replies = [
        (n, format_chatml(*chat[:n]), chat[n - 1][1]) for n in range(2, len(chat), 2)
    ]
    assert collect_sorted(examples_df) == [
        *replies,
        (len(chat), format_chatml(*chat), None),
    ]


def test_handles_edge_case_rows_and_empty_input(frame):
    long_text = "word " * 200_000
    rows = [
        (1, None, "assistant", long_text),
        (1, 5, "user", "b"),
        (1, 5, "user", "a"),
        (1, 0, None, None),
    ]
    rows += [(None, 0, "assistant", "no conversation")]
    chat = [("", ""), ("user", "a"), ("user", "b"), ("assistant", long_text)]
    assert collect_examples(expand_replies(frame(TURNS_SCHEMA, rows))) == {
        (1, 4): (format_chatml(*chat), long_text)
    }
    assert expand_replies(frame(TURNS_SCHEMA, []), keep_unanswered=True).collect() == []


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("[INST]", "</s>", ("[/INST]", "[[", "$x"))],
)
def test_escaping_prevents_turn_injection_via_role_or_text(frame, template):
    control_strings = [template.turn_start, template.turn_end, *template.reserved]
    fragments, rng = [
        *control_strings,
        "&",
        "#",
        "&#60;",
        "&#38;",
        "&#10;",
        ";",
        "<",
        "[",
        "\n",
        "\\",
        "x",
    ], random.Random(0)
    chat = [
        tuple("".join(rng.choices(fragments, k=rng.randrange(7))) for _ in range(2))
        for _ in range(120)
    ]
    turns_df = frame(TURNS_SCHEMA, [(1, i, *turn) for i, turn in enumerate(chat)])
    example_df = expand_replies(turns_df, template, keep_unanswered=True)
    ((text, parsed),) = collect_sorted(
        example_df.select("text", template.parse(F.col("text")))
    )
    assert parsed == chat and [text.count(control) for control in control_strings] == [
        120,
        120,
        *[0] * len(template.reserved),
    ]


def test_rejects_control_string_that_collides_with_escape_sequences():
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(turn_start="### ")
