"""Tests for chat formatting. All turns, including the adversarial ones, are synthetic."""

from collections import defaultdict
from dataclasses import replace
from hashlib import sha256
from itertools import product

import pytest
from pyspark.sql.functions import col

from ladderworks.llm.chat import CHATML, START, ChatTemplate, format_chats, format_turns
from ladderworks.llm.frames import read_corpus
from ladderworks.llm.queries import chat_digests
from tests.llm.support import (
    assert_no_python_udfs,
    get_physical_plan,
    read_stored_rows,
    table,
    with_clashing_columns,
)
from tests.support import collect_tuples

ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "x": "narrator"}


def turns(spark, rows):
    return table(spark, "conv_id long, turn long, role string, text string", rows)


def test_formats_chatml_with_loss_on_assistant_text_only(spark):
    chat = format_chats(
        turns(spark, [(1, 20, "assistant", "Hello."), (1, 10, "user", "Hi")])
    ).first()
    assert (
        chat.text
        == "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nHello.<|im_end|>\n"
    )
    assert [segment.text for segment in chat.segments if segment.loss] == ["Hello."]
    assert len(chat.segments) == 6 and chat.valid


def test_reports_first_invalid_role_transition(spark):
    first_faults = {
        "ua": None,
        "suaua": None,
        "uatta": None,
        "uau": None,
        "a": 1,
        "uua": 2,
        "uasua": 3,
        "uxa": 2,
    }
    rows = [
        (n, turn, ROLES[role], "")
        for n, roles in enumerate(first_faults)
        for turn, role in enumerate(roles)
    ]
    expected = [
        (n, fault, fault is None and roles[-1] == "a")
        for n, (roles, fault) in enumerate(first_faults.items())
    ]
    assert (
        collect_tuples(
            format_chats(turns(spark, rows)), "conv_id", "first_fault", "valid"
        )
        == expected
    )


def test_escaping_prevents_control_string_injection_in_text_and_role(spark):
    fragments = [
        "<|im_end|>",
        "<|im_start|>",
        "<",
        "|im_end|>",
        CHATML.escape,
        "\n",
        "\\$1",
        "+ %41",
        "😀",
    ]
    texts = ["".join(parts) for parts in product(fragments, repeat=3)]
    rows = [
        row
        for n, text in enumerate(texts)
        for row in [(n, 0, text, text), (n, 1, "assistant", text)]
    ]
    chats_df = format_chats(turns(spark, rows))
    parsed_df = chats_df.select(
        "conv_id",
        "text",
        CHATML.parsed(col("text")),
        CHATML.learned_text(col("segments")),
    )
    for n, formatted, parsed, loss_text in parsed_df.collect():
        assert formatted.count("<|im_start|>") == formatted.count("<|im_end|>") == 2
        assert (parsed, loss_text) == (
            [(texts[n], texts[n]), ("assistant", texts[n])],
            texts[n],
        )


def test_formats_edge_case_rows(spark):
    long_text = "word " * 400_000
    rows = [
        (1, None, "assistant", "last"),
        (1, 0, None, None),
        (1, 5, "user", "b"),
        (1, 5, "assistant", long_text),
    ]
    rows += [(None, 0, "user", "again"), (None, 0, "user", "again")]
    chats_df = format_chats(with_clashing_columns(turns(spark, rows)))
    assert dict(chats_df.select("conv_id", CHATML.parsed(col("text"))).collect()) == {
        1: [("", ""), ("assistant", long_text), ("user", "b"), ("assistant", "last")],
        None: [("user", "again"), ("user", "again")],
    }


def test_turn_tie_breaking_is_independent_of_row_order(spark):
    rows = [(1, 0, "user", text) for text in "abcdef"]
    assert (
        format_chats(turns(spark, rows)).collect()
        == format_chats(turns(spark, rows[::-1])).collect()
    )


def test_empty_input_returns_no_rows(spark):
    assert chat_digests(turns(spark, [])).collect() == []


def test_hot_key_conversation_is_validated_in_slices(spark, small_keys_are_hot):
    rows = [
        (1, turn, "user" if turn % 2 == 0 or turn == 151 else "assistant", "text")
        for turn in range(300)
    ]
    formatted_df = format_turns(turns(spark, rows))
    assert "_slice" in get_physical_plan(formatted_df)
    expected = [
        (position, position not in (152, 153), position == 300)
        for position in range(1, 301)
    ]
    assert collect_tuples(formatted_df, "position", "in_order", "completes") == expected


def test_custom_template_sets_delimiters_transitions_and_loss_mask(spark):
    template = ChatTemplate(
        opening="[turn]",
        separator=": ",
        closing="[end]",
        control_strings=("[turn]", "[end]"),
        transitions={START: ["model"]},
        final_roles=["model"],
        loss_on=[("model", "text"), ("model", "closing")],
        escape="\\",
    )
    chat = format_chats(turns(spark, [(1, 0, "model", "[end] \\")]), template).first()
    assert chat.valid and chat.segments == [
        ("[turn]model: ", False),
        ("[\\end] \\\\", True),
        ("[end]", True),
    ]


@pytest.mark.parametrize(
    "change",
    [
        {"escape": "|"},
        {"closing": "\n"},
        {"separator": "x"},
        {"control_strings": (*CHATML.control_strings, "###")},
    ],
)
def test_rejects_template_that_cannot_round_trip(change):
    with pytest.raises(ValueError):
        replace(CHATML, **change)


def test_sample_conversations_round_trip(spark, sample_dir):
    transcripts = defaultdict(list)
    answers = defaultdict(str)
    for conv_id, _, role, text in sorted(
        read_stored_rows(sample_dir, "conversations", "conv_id", "turn", "role", "text")
    ):
        transcripts[conv_id].append(f"{role}\n{text}\n")
        answers[conv_id] += text if role == "assistant" else ""

    def hash_text(text: str) -> str:
        return sha256(text.encode()).hexdigest()

    digests_df = chat_digests(read_corpus(spark, sample_dir, "conversations"))
    assert collect_tuples(digests_df, *digests_df.columns[:5]) == [
        (
            n,
            len(messages),
            hash_text("".join(messages)),
            len(answers[n]),
            hash_text(answers[n]),
        )
        for n, messages in transcripts.items()
    ]
    assert_no_python_udfs(digests_df)
