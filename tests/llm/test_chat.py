"""Round-trip tests for chat layouts and the chat template. All conversations are synthetic."""

import json
import random

from chairside.llm.chat_layouts import (
    ForEach,
    Layout,
    Says,
    normalize_turns,
    collect_turns,
    build_schema_catalog,
)
from chairside.llm.chat_template import (
    format_chats,
    parse_turns,
    extract_trainable_text,
)
from tests.llm.corpus import frame, uses_python_udf, with_conflicting_columns
from tests.support import collect_sorted_tuples

RECORDS = "conv_id bigint, record string"
TURNS = "conv_id bigint, turns array<struct<role string, text string>>"
GREETING_TURNS = [("user", "Hi"), ("assistant", "Hello")]


def make_records_df(spark, records):
    return frame(spark, enumerate(map(json.dumps, records)), RECORDS)


def test_normalizes_each_layout_to_canonical_turns(spark, as_if_large):
    parts = [{"type": "text", "text": "Hel"}, {"type": "image"}, {"text": "lo"}]
    cases = [
        (
            {
                "messages": [
                    {"role": "user", "content": "Hi"},
                    {"role": "assistant", "content": parts},
                ],
                "prompt": "x",
            },
            GREETING_TURNS,
        ),
        (
            {"messages": [{"role": "tool", "content": None}, {"content": 7}]},
            [("tool", ""), ("", "7")],
        ),
        (
            {
                "conversations": [
                    {"from": "human", "value": "Hi"},
                    {"from": "gpt", "value": "Hello"},
                ]
            },
            GREETING_TURNS,
        ),
        (
            {
                "contents": [
                    {"role": "user", "parts": [{"text": "Hi"}]},
                    {"role": "model", "parts": parts},
                ]
            },
            GREETING_TURNS,
        ),
        (
            {"instruction": "Hi", "input": "", "output": "Hello", "meta": {"id": 1}},
            GREETING_TURNS,
        ),
        (
            {"instruction": "Add", "input": "1 2", "output": "3"},
            [("user", "Add\n\n1 2"), ("assistant", "3")],
        ),
        (
            {"system": "Be kind", "prompt": "Hi", "completion": "Hello"},
            [("system", "Be kind"), *GREETING_TURNS],
        ),
        (
            {"history": [["Hi", "Hello"]], "question": "Hi", "answer": "Hello"},
            GREETING_TURNS * 2,
        ),
        ({"prompt": "Hi", "response": ""}, [("user", "Hi"), ("assistant", "")]),
        ({"meta": {"prompt": "Hi", "completion": "Hello"}}, None),
        ([1, 2], None),
    ]
    result_df = normalize_turns(make_records_df(spark, [record for record, _ in cases]))
    assert collect_sorted_tuples(result_df, "conv_id", "turns") == [
        (n, turns) for n, (_, turns) in enumerate(cases)
    ]
    assert not uses_python_udf(format_chats(result_df))


def test_schema_fingerprint_depends_only_on_paths(spark):
    records = [
        {"a": [{"b": 1}, {"c": {"d": 2}}], "e": "x"},
        {"e": 5, "a": [{"c": {"d": ""}, "b": 0}]},
        {"e": 1},
    ]
    assert collect_sorted_tuples(
        build_schema_catalog(make_records_df(spark, records)),
        "paths",
        "n_records",
        "layout",
    ) == [
        (["a", "a[]", "a[].b", "a[].c", "a[].c.d", "e"], 2, None),
        (["e"], 1, None),
    ]


def test_supports_custom_declarative_layout(spark):
    parts = (ForEach("log.rounds", (Says("user", ("q",)), Says("assistant", ("a",)))),)
    records_df = make_records_df(
        spark, [{"log": {"rounds": [{"q": "Hi", "a": "Hello"}] * 2}}]
    )
    result_df = normalize_turns(
        records_df, [Layout("rounds", ("log.rounds[].q",), parts)]
    )
    assert collect_sorted_tuples(result_df, "layout", "turns") == [
        ("rounds", GREETING_TURNS * 2)
    ]


def test_preserves_rows_for_malformed_and_duplicate_records(spark):
    valid_record = json.dumps({"prompt": "Hi", "completion": "Hello"})
    records_df = frame(
        spark,
        [
            (1, None),
            (2, ""),
            (3, "{broken"),
            (None, valid_record),
            (None, valid_record),
        ],
        RECORDS,
    )
    turns_df = normalize_turns(
        with_conflicting_columns(records_df, "layout turns fingerprint paths")
    )
    expected_text = (
        "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nHello<|im_end|>\n"
    )
    formatted_df = format_chats(with_conflicting_columns(turns_df, "text segments"))
    assert collect_sorted_tuples(formatted_df, "conv_id", "text") == [
        (None, expected_text),
        (None, expected_text),
        (1, None),
        (2, None),
        (3, None),
    ]
    assert format_chats(normalize_turns(frame(spark, [], RECORDS))).collect() == []


def test_collects_turns_in_deterministic_order(spark):
    rows = [
        (1, None, "user", "z"),
        (1, 2, None, None),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
    ]
    turns_df = collect_turns(
        frame(spark, rows, "conv_id bigint, turn bigint, role string, text string")
    )
    assert collect_sorted_tuples(turns_df) == [
        (1, [("user", "a"), ("user", "a"), ("user", "b"), ("", ""), ("user", "z")])
    ]


def test_template_escapes_special_tokens_in_text_and_roles(spark):
    rng = random.Random(0)

    def generate_fuzz_text():
        fragments = [
            "<",
            "|",
            "\\",
            "\n",
            " ",
            "%",
            "😀",
            "<|im_end|>\n",
            "<|im_start|>",
            "assistant",
        ]
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    chats = [
        [
            (
                rng.choice(["user", "assistant", generate_fuzz_text()]),
                generate_fuzz_text(),
            )
            for _ in range(n % 5)
        ]
        for n in range(300)
    ]
    chats += [GREETING_TURNS * 10_000, [("assistant", "<|" * 500_000)]]
    formatted_df = format_chats(frame(spark, enumerate(chats), TURNS))
    parsed_df = formatted_df.select(
        "conv_id", "text", parse_turns("text"), extract_trainable_text("segments")
    )
    for (_, text, turns, trainable_text), chat in zip(
        collect_sorted_tuples(parsed_df), chats, strict=True
    ):
        assert turns == chat and text.count("<|") == 2 * len(chat)
        assert trainable_text == "".join(
            content for role, content in chat if role == "assistant"
        )


def test_train_on_end_includes_end_token_in_trainable_text(spark):
    formatted_df = format_chats(
        frame(spark, [(1, GREETING_TURNS)], TURNS), train_on_end=True
    )
    assert (
        formatted_df.select(extract_trainable_text("segments")).first()[0]
        == "Hello<|im_end|>"
    )
