"""Tests for chat layouts and the chat template. All conversations are synthetic."""

import json
import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from clickrank.errors import InputError
from clickrank.llm.chat_layouts import (
    FixedTurn,
    TurnList,
    normalize_turns,
    collect_turns,
    count_unknown_schemas,
)
from clickrank.llm.chat_template import ChatTemplate
from clickrank.llm.queries import compute_chat_digests
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, with_conflicting_columns
from tests.support import physical_plan, table

RECORD_SCHEMA = "conv_id long, record string"
CHAT_SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>"
QA_TURNS = [("user", "Q"), ("assistant", "A")]
CONTENT_PARTS = [
    {"type": "text", "text": "A"},
    {"type": "image"},
    {"type": "text", "text": "B"},
]

EXAMPLES = [
    (
        {"completion": "A", "prompt": "Q", "meta": {"prompt": 1}},
        "prompt_completion",
        QA_TURNS,
    ),
    (
        {"prompt": None, "response": 7},
        "prompt_response",
        [("user", ""), ("assistant", "7")],
    ),
    (
        {"system": "S", "question": "Q", "answer": "A"},
        "question_answer",
        [("system", "S"), *QA_TURNS],
    ),
    (
        {"instruction": "Q", "input": "", "output": "A", "system": ""},
        "instruction",
        QA_TURNS,
    ),
    (
        {"instruction": "Q", "input": "I", "output": "A"},
        "instruction",
        [("user", "Q\n\nI"), ("assistant", "A")],
    ),
    (
        {
            "conversations": [
                {"from": "human", "value": "Q"},
                {"from": "gpt", "value": "A"},
            ]
        },
        "speakers",
        QA_TURNS,
    ),
    (
        {"messages": [{"role": "gpt", "content": "A"}, {}]},
        "messages",
        [("gpt", "A"), ("", "")],
    ),
    ({"messages": []}, "messages", []),
    (
        {
            "messages": [
                {"role": "user", "content": "Q"},
                {"role": "tool", "content": CONTENT_PARTS},
            ]
        },
        "message_parts",
        [("user", "Q"), ("tool", "AB")],
    ),
    ({"prompt": "Q", "output": "A"}, None, None),
    ({"log": [{"who": "me", "said": {"text": "Q"}}], "note": "S"}, None, None),
]


def test_detects_layout_from_schema_fingerprint(spark):
    texts = [
        *(json.dumps(record) for record, _, _ in EXAMPLES),
        None,
        "",
        "{broken",
        "[1]",
    ]
    records_df = with_conflicting_columns(
        table(spark, enumerate(texts), RECORD_SCHEMA), "turns", "layout", "other"
    )
    normalized_df = normalize_turns(records_df.repartition(2))
    rows = [row for _, row in sorted(collect_by_id(normalized_df, "conv_id").items())]
    expected = [example[1:] for example in EXAMPLES] + [(None, None)] * 4
    assert [(row.layout, row.turns) for row in rows] == expected
    assert rows[0].fingerprint != rows[1].fingerprint and rows[0].other == "clash"
    assert sorted(map(tuple, count_unknown_schemas(normalized_df).collect())) == [
        ([], 3),
        (["[]"], 1),
        (["log", "log[]", "log[].said", "log[].said.text", "log[].who", "note"], 1),
        (["output", "prompt"], 1),
    ]


def test_preserves_long_text_up_to_parser_limit(spark):
    prompt = F.repeat(F.lit("x"), (20_000_000 + F.col("id")).cast("int")).alias(
        "prompt"
    )
    record = F.to_json(F.struct(prompt, F.lit("A").alias("response")))
    lengths_df = normalize_turns(spark.range(2), record).select(
        F.length(F.col("turns")[0]["text"])
    )
    assert lengths_df.collect() == [(20_000_000,), (None,)]


def test_supports_custom_layout_definitions(spark):
    turn_list = TurnList("log", "who", "said.text", {"me": "user"})
    layouts = {"log": (FixedTurn("system", ("note",)), turn_list)}
    log_expr = "array(struct('me' AS who, struct('Q' AS text) AS said))"
    nested_df = spark.sql(f"SELECT 'S' AS note, {log_expr} AS log")
    normalized_df = normalize_turns(nested_df, F.to_json(F.struct("*")), layouts)
    assert normalized_df.first().turns == [("system", "S"), ("user", "Q")]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|start|>", "<|end|>")]
)
def test_template_round_trips_and_prevents_turn_injection(spark, template):
    rng = random.Random(0)
    fragments = [
        *"\\\\0123#: \n🙂",
        "###",
        "</turn>",
        "</turn",
        "<|end|>",
        "<|start|>",
        "assistant",
    ]

    def make_fuzzed_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 9)))

    def make_fuzzed_turn():
        return rng.choice(["assistant", make_fuzzed_text()]), make_fuzzed_text()

    chats = [[make_fuzzed_turn() for _ in range(conv_id % 6)] for conv_id in range(600)]
    chats += [[("assistant", text or "")] * 2 for text in EDGE_CASE_TEXTS]
    formatted_df = template.format(
        with_conflicting_columns(
            table(spark, enumerate(chats), CHAT_SCHEMA), "formatted"
        )
    )
    parsed_df = formatted_df.repartition(2).select(
        "*",
        template.parse(F.col("formatted")).alias("parsed"),
        template.learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned"),
    )
    for row in parsed_df.collect():
        assert row.parsed == row.turns == chats[row.conv_id]
        assert row.learned == "".join(
            text for role, text in row.turns if role == "assistant"
        )
        assert row.formatted.count(template.opening) == len(row.turns)
        assert row.formatted.count(template.closing) == len(row.turns)


def test_formats_known_and_null_turns(spark):
    chats = [
        (0, [(None, "hi"), ("assistant", r"\### ok"), ("assistant", None)]),
        (1, None),
    ]
    rows = collect_by_id(
        ChatTemplate().format(table(spark, chats, CHAT_SCHEMA)), "conv_id"
    )
    lines = [
        "### : hi</turn>",
        r"### assistant: \0\1 ok</turn>",
        "### assistant: </turn>",
        "",
    ]
    assert rows[0].formatted == "\n".join(lines)
    assert rows[0].loss_spans == [(31, 7), (61, 0)]
    assert (rows[1].formatted, rows[1].loss_spans) == (None, None)
    with pytest.raises(InputError):
        ChatTemplate(opening="\\")


def test_collect_turns_splits_long_conversations(spark):
    turns = [
        (1, 2, "b", "x"),
        (1, None, None, None),
        (1, 2, "a", "y"),
        *[(1, 0, "a", "z")] * 2,
    ]
    df = table(spark, turns, "conv_id long, turn long, role string, text string")
    parts = sorted(
        collect_turns(
            with_conflicting_columns(df, "part", "turns"), part_turns=2
        ).collect()
    )
    expected = [[("a", "z"), ("a", "z")], [("a", "y"), ("b", "x")], [("", "")]]
    assert [part.turns for part in parts] == expected


def test_digests_are_independent_of_conversation_splits(spark, either_plans):
    def make_record(turns):
        return json.dumps(
            {"messages": [{"role": role, "content": text} for role, text in turns]}
        )

    turns = [*QA_TURNS, ("user", "</turn>"), ("assistant", "### 🙂")]
    halves = [(1, make_record(turns[2:])), (0, make_record(turns[:2]))]
    parts = [
        (1, 0, make_record(turns)),
        *((conv_id, *half) for conv_id in (2, None) for half in halves),
    ]
    records_df = table(spark, parts, "conv_id long, part long, record string")
    rows = collect_by_id(
        compute_chat_digests(
            with_conflicting_columns(records_df, "n_parts", "digests")
        ),
        "conv_id",
    )

    serialized = "".join(f"{role}\n{text}\n" for role, text in turns)
    turns_digest, loss_text_digest = (
        sha256(text.encode()).hexdigest() for text in (serialized, "A### 🙂")
    )
    assert rows[1][1:5] == (4, turns_digest, 6, loss_text_digest)
    assert rows[1][1:] == rows[2][1:] == rows[None][1:]


def test_formatting_handles_empty_input_and_avoids_udfs_and_shuffles(spark):
    records_df = (
        spark.range(1)
        .filter("id > 0")
        .select(F.col("id").cast("string").alias("record"))
    )
    formatted_df = ChatTemplate().format(normalize_turns(records_df))
    assert formatted_df.collect() == []
    assert not any(
        node in physical_plan(formatted_df) for node in ("Python", "Arrow", "Exchange")
    )
