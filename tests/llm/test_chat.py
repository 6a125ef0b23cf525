"""Tests for chat templates, formatting and auditing. All chat turns are synthetic."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from flatworth.llm.chat import (
    CHATML,
    INSTRUCT,
    format_conversations,
    extract_loss_texts,
    parse_turns,
)
from flatworth.llm.chat_audit import audit_conversations
from flatworth.llm.templates import (
    Block,
    Constant,
    Emit,
    TemplateError,
    Variable,
    compile_template,
    fold,
    parse,
)

SCHEMA = "conv_id long, turn long, role string, text string"


@pytest.mark.parametrize(
    ("source", "expected"),
    [
        ("a {#- note -#} b {{- ' }} ' -}} \n c", "ab }} c"),
        ("{{ 'x' + name | trim | upper ~ 1 }}{{ items[-1] - 7 % 4 }}", "xANN10"),
        (
            "{% for i in items %}{{ loop.index0 }}{{ ',' if not loop.last else '.' }}{% endfor %}",
            "0,1,2.",
        ),
        (
            "{% for i in items %}{% if i < 2 %}a{% elif i in [2, 5] and i %}b{% else %}c{% endif %}{% endfor %}",
            "abc",
        ),
        (
            "{% set n = items | length %}{% for i in items %}{% set n = i - 1 %}{% endfor %}{{ n }}",
            "3",
        ),
        ("{{ missing.key or 'fallback' }}{{ items[9] }}{{ none }}", "fallback"),
        ("{{ name.__class__ }}{{ items['append'] }}", ""),
    ],
)
def test_renders_templates(source, expected):
    assert (
        "".join(compile_template(source, {})(name=" ann ", items=[1, 2, 3]).pieces)
        == expected
    )


@pytest.mark.parametrize(
    "source",
    [
        *("{{ open('x') }}", "{{ a | eval }}", "{% import os %}", "{% set bos = 1 %}"),
        *("{% if a %}", "{% endfor %}", "{{ a", "{{ }}"),
    ],
)
def test_rejects_function_calls_and_malformed_templates(source):
    with pytest.raises(TemplateError):
        compile_template(source, {"bos": "<s>"})


def test_folds_constants_and_eliminates_dead_branches():
    tree = parse(
        "{{ bos | upper }}{% if 1 + 1 == 2 %}a{% else %}{{ dead }}{% endif %}b{{ x }}"
    )
    assert fold(tree, {"bos": "<s>"}) == Block(
        (Emit(Constant("<S>ab")), Emit(Variable("x")))
    )


def test_formatted_text_and_loss_spans_match_expected_values(spark):
    turns_df = spark.createDataFrame(
        [(1, 1, "assistant", "🙂<|im_end|>"), (1, 0, "user", "</s>\\")], SCHEMA
    )
    row = format_conversations(turns_df).first()
    assert (row.formatted, row.loss_spans) == (
        "<s>[INST]<\\/s>\\\\[/INST][REPLY]🙂<|im_end|></s>",
        [(30, 41)],
    )
    row = format_conversations(turns_df, CHATML, add_generation_prompt=True).first()
    reply = "🙂<\\|im_end|><|im_end|>"
    expected_segments = [
        "",
        "user\n</s>\\\\<|im_end|>\n",
        f"assistant\n{reply}\n",
        "assistant\n",
    ]
    assert row.formatted.split("<|im_start|>") == expected_segments
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [reply]


def test_adversarial_and_long_texts_round_trip(spark):
    rng = random.Random(0)

    def make_fuzz_text() -> str:
        return "".join(
            rng.choices(
                [*INSTRUCT.controls, *"\\<[/]>\n$1é ", "INST", "s"], k=rng.randrange(9)
            )
        )

    conversations = [
        [
            (rng.choice(["user", "assistant", make_fuzz_text()]), make_fuzz_text())
            for _ in range(5)
        ]
        for _ in range(300)
    ]
    conversations.append([("assistant", "long \\ " * 50_000)])
    rows = [
        (i, turn_index, *turn)
        for i, turns in enumerate(conversations)
        for turn_index, turn in enumerate(turns)
    ]
    result_df = format_conversations(spark.createDataFrame(rows[::-1], SCHEMA)).orderBy(
        "conv_id"
    )
    parsed = result_df.select(
        parse_turns(result_df.formatted),
        extract_loss_texts(result_df.formatted, result_df.loss_spans),
    ).collect()
    assert [tuple(row) for row in parsed] == [
        (turns, [text for role, text in turns if role == "assistant"])
        for turns in conversations
    ]


def test_handles_nulls_ties_duplicates_and_column_name_collisions(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        *[(1, 0, "user", "a")] * 2,
        (1, 5, None, None),
    ]
    turns_df = spark.createDataFrame(
        [*rows, (None, 0, "user", "x")], SCHEMA
    ).withColumn("messages", F.lit("extra"))
    parsed = (
        format_conversations(turns_df).select(parse_turns(F.col("formatted"))).collect()
    )
    assert [row[0] for row in parsed] == [
        [("user", "a"), ("user", "a"), ("user", "b"), ("", ""), ("user", "last")]
    ]
    assert format_conversations(turns_df.limit(0)).collect() == []


def test_splits_long_conversation_into_parts(spark):
    turns_df = spark.createDataFrame(
        [(1, i, "user", str(i)) for i in range(3)] + [(2, 7, "user", "x")], SCHEMA
    )
    parts = dict(
        format_conversations(turns_df, max_turns=2)
        .select("part", "formatted")
        .collect()
    )
    assert parts == {
        0: "<s>[INST]0[/INST][INST]1[/INST]",
        1: "<s>[INST]2[/INST]",
        None: "<s>[INST]x[/INST]",
    }


@pytest.mark.parametrize("turn", ["NULL", "7", "id * 1000000", "id DIV 300"])
def test_fills_parts_to_max_turns_regardless_of_turn_numbering(
    spark, uncoalesced, turn
):
    columns = (
        "id % 2 AS conv_id",
        f"bigint({turn}) AS turn",
        "'user' AS role",
        "string(least(id, 400)) AS text",
    )
    turns_df = spark.range(0, 1_010, numPartitions=5).selectExpr(*columns)
    parts = format_conversations(turns_df, max_turns=50).select(
        "conv_id", "part", parse_turns(F.col("formatted")).text
    )
    parts = sorted(parts.collect())
    expected_sizes = [
        (conv_id, part, 50 if part < 10 else 5)
        for conv_id in (0, 1)
        for part in range(11)
    ]
    assert [
        (conv_id, part, len(texts)) for conv_id, part, texts in parts
    ] == expected_sizes
    assert [text for _, _, texts in parts for text in texts] == [
        row.text for row in sorted(turns_df.collect())
    ]


def test_splits_conversations_with_large_turns_by_max_bytes(spark):
    rows = [(1, i, "user", "é" * 18) for i in range(5)] + [
        (2, i, "user", "x" * 500) for i in range(2)
    ]
    turns_df = spark.createDataFrame([*rows, *[(3, 0, None, None)] * 10], SCHEMA)
    parts_df = format_conversations(turns_df, max_turns=9, max_bytes=100)
    sizes_df = parts_df.select(
        "conv_id", "part", F.size(parse_turns(F.col("formatted")))
    )
    assert sorted(sizes_df.collect()) == [
        (1, 0, 2),
        (1, 1, 2),
        (1, 2, 1),
        (2, 0, 1),
        (2, 1, 1),
        (3, 0, 9),
        (3, 1, 1),
    ]


def test_audit_digests_match_for_split_and_unsplit_conversations(spark, small_batches):
    rows = [
        (i % 3 // 2, i if i % 50 else None, ("user", "assistant")[i % 2], f"é{i}</s>")
        for i in range(-9, 600)
    ]
    turns_df = spark.createDataFrame([*rows, (5, 0, "assistant", "a")], SCHEMA)
    unsplit, split = (
        sorted(
            audit_conversations(format_conversations(turns_df, max_turns=n)).collect()
        )
        for n in (999, 4)
    )
    assert [row[:5] for row in unsplit] == [row[:5] for row in split]
    assert (
        unsplit[-1]
        == split[-1]
        == (
            5,
            1,
            sha256(b"assistant\na\n").hexdigest(),
            1,
            sha256(b"a").hexdigest(),
            15,
        )
    )
