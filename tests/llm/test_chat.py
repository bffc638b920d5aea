"""Tests for chat layout detection and formatting. All conversations are synthetic."""

import json
import random

from pyspark.sql.functions import col, lit, try_parse_json

from logloom.llm.chat import (
    CONTROL_STRINGS,
    escape_control_strings,
    format_conversations,
    format_turn_rows,
    extract_loss_text,
    parse_turns,
)
from logloom.llm.layouts import LAYOUTS, Layout, FixedRoleTurn, normalize_turns
from tests.llm.support import with_conflicting_columns
from tests.support import get_executed_plan, rows

EXPECTED_TURNS = [("user", "Hi"), ("assistant", "Hello")]
CONTENT_PARTS = [{"type": "text", "text": "Hel"}, {"type": "image"}, {"text": "lo"}]
SHAREGPT_TURNS = [{"from": "human", "value": "Hi"}, {"from": "gpt", "value": "Hello"}]
RECORDS = [
    (
        {"prompt": "Hi", "completion": "Hello", "meta": {"prompt": 1}},
        "prompt_completion",
        EXPECTED_TURNS,
    ),
    (
        {"completion": "Hello", "prompt": "Hi", "messages": None, "answer": None},
        "prompt_completion",
        EXPECTED_TURNS,
    ),
    (
        {"prompt": "Hi", "response": None},
        "prompt_response",
        [("user", "Hi"), ("assistant", "")],
    ),
    (
        {"question": "Hi", "answer": "Hello", "system": "Rule"},
        "question_answer",
        [("system", "Rule"), *EXPECTED_TURNS],
    ),
    (
        {"instruction": "Hi", "input": "", "output": "Hello"},
        "instruction",
        EXPECTED_TURNS,
    ),
    (
        {"instruction": "Add", "input": "1 2", "output": 3},
        "instruction",
        [("user", "Add\n\n1 2"), ("assistant", "3")],
    ),
    (
        {
            "messages": [
                {"role": "user", "content": "Hi"},
                {"role": "assistant", "content": CONTENT_PARTS},
            ]
        },
        "messages",
        EXPECTED_TURNS,
    ),
    ({"conversations": SHAREGPT_TURNS}, "conversations", EXPECTED_TURNS),
    ({"role": "tool", "content": "42"}, "message", [("tool", "42")]),
    ({"role": None, "text": None}, "turn", [("", "")]),
    ({"data": {"ask": "Hi", "reply": "Hello"}}, "nested", EXPECTED_TURNS),
    ({"prompt": "Hi", "answer": "Hello"}, None, None),
    ({"messages": []}, None, None),
    ([1, 2], None, None),
    (None, None, None),
]


def make_turns_df(spark, turns):
    return spark.createDataFrame(
        turns, "conv_id long, turn long, role string, text string"
    )


def read_back(formatted_df):
    text = col("text")
    parsed_df = formatted_df.select(
        "conv_id", "part", parse_turns(text), extract_loss_text(text, col("loss_spans"))
    )
    return {
        (conv_id, part): ([tuple(turn) for turn in turns], loss_text)
        for conv_id, part, turns, loss_text in parsed_df.collect()
    }


def test_detects_layout_by_fingerprint(spark):
    nested_layout = Layout(
        "nested",
        [
            FixedRoleTurn("user", ["data.ask"]),
            FixedRoleTurn("assistant", ["data.reply"]),
        ],
    )
    lines = [json.dumps(record) for record, _, _ in RECORDS] + ['{"prompt": "cut', None]
    input_df = spark.createDataFrame(
        enumerate(lines), "conv_id long, line string"
    ).withColumn("turn", lit(0))
    normalized_df = normalize_turns(
        with_conflicting_columns(input_df),
        try_parse_json("line"),
        [*LAYOUTS, nested_layout],
    )
    actual = normalized_df.orderBy("conv_id").collect()
    assert [(row.layout, row.turns) for row in actual] == [
        case[1:] for case in RECORDS
    ] + [(None, None)] * 2
    assert actual[0].fingerprint == actual[1].fingerprint != actual[2].fingerprint
    parsed_turns = {
        conv_id: turns
        for (conv_id, _), (turns, _) in read_back(
            format_conversations(normalized_df)
        ).items()
    }
    assert parsed_turns == {
        n: turns for n, (_, _, turns) in enumerate(RECORDS) if turns
    }


def test_applies_chat_template_and_loss_mask(spark):
    turns = [
        ("system", "é"),
        ("user", "</s>[INST] a\\b"),
        ("assistant", "ok"),
        ("tool", "42"),
    ]
    formatted_df = format_turn_rows(
        make_turns_df(spark, [(1, n, *turn) for n, turn in enumerate(turns)])
    )
    expected_text = r"<s>[SYS]é[/SYS][INST]<\/s>[\INST] a\\b[/INST][ANS]ok</s>[ROLE]tool[TEXT]42[/TEXT]"
    assert rows(formatted_df) == [(1, 0, expected_text, [(51, 53)])]
    plan = get_executed_plan(formatted_df)
    assert "Python" not in plan and plan.count("Exchange") == 1


def test_round_trips_arbitrary_roles_and_text(spark):
    rng = random.Random(0)
    fragments = [
        *CONTROL_STRINGS,
        "\\",
        "[",
        "<",
        "/",
        "s>",
        "INST]",
        "\n",
        "\r",
        " ",
        "$1",
        "😀",
        "\x00",
    ]

    def make_random_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    def make_random_turn():
        return (
            rng.choice(["user", "assistant", "system", make_random_text()]),
            make_random_text(),
        )

    conversations = {
        n: [make_random_turn() for _ in range(1 + n % 6)] for n in range(300)
    }
    turn_rows = [
        (n, turn_index, *turn)
        for n, turns in conversations.items()
        for turn_index, turn in enumerate(turns)
    ]
    turns_df = make_turns_df(spark, turn_rows[::-1])
    assert read_back(format_turn_rows(turns_df)) == {
        (n, 0): (turns, "".join(text for role, text in turns if role == "assistant"))
        for n, turns in conversations.items()
    }
    escaped_texts = [
        text
        for (text,) in turns_df.select(escape_control_strings(col("text"))).collect()
    ]
    assert not any(
        control in text for text in escaped_texts for control in CONTROL_STRINGS
    )


def test_handles_nulls_ties_and_duplicates(spark):
    turns = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        *[(1, 0, "user", "a")] * 2,
        (1, 1, None, None),
    ]
    turns_df = with_conflicting_columns(
        make_turns_df(spark, [*turns, (None, 0, "assistant", None)])
    )
    turns_df = turns_df.withColumns(
        {name: lit(1) for name in ("turns", "layout", "record", "said")}
    )
    assert read_back(format_turn_rows(turns_df)) == {
        (1, 0): (
            [("user", "a"), ("user", "a"), ("user", "b"), ("", ""), ("user", "last")],
            "",
        ),
        (None, 0): ([("assistant", "")], ""),
    }
    assert format_turn_rows(make_turns_df(spark, [])).collect() == []


def test_formats_long_conversation_with_and_without_splitting(spark):
    turns = [("assistant", f"é{n}") for n in range(29_999)] + [
        ("user", "[INST]" * 300_000)
    ]
    turns_df = make_turns_df(spark, [(1, n, *turn) for n, turn in enumerate(turns)])
    assert read_back(format_turn_rows(turns_df)) == {
        (1, 0): (turns, "".join(text for _, text in turns[:-1]))
    }
    parts = read_back(format_turn_rows(turns_df, turns_per_part=10_000))
    assert [parts[1, n][0] for n in range(3)] == [
        turns[:10_000],
        turns[10_000:20_000],
        turns[20_000:],
    ]
