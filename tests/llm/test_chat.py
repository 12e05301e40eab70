"""Chat template tests. All turns, including the injection attempts, are synthetic."""

import random
import re
from dataclasses import replace

import pytest
from pyspark.sql.functions import lit

from tests.compare import get_physical_plan, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS
from topicyard.llm.chat import (
    INSTRUCTION_TEMPLATE,
    ChatTemplate,
    Role,
    assemble,
    format_turns,
    validate,
)

TOOL_TEMPLATE = ChatTemplate(
    roles={
        "user": Role("<|go|>user\n", "<|end|>\n", ["assistant"], may_start=True),
        "tool": Role("<|go|>tool\n", "<|end|>\n", ["assistant", "tool"]),
        "assistant": Role(
            "<|go|>assistant\n",
            "<|end|>\n",
            ["user", "tool"],
            loss=True,
            loss_on_closing=True,
        ),
    },
    controls=["<|go|>", "<|is|>", "<|end|>"],
    unknown=("<|go|>other ", "<|is|>", "<|end|>\n"),
)


def create_turns_df(spark, rows):
    df = spark.createDataFrame(
        rows, "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
    )
    return df.withColumns(
        dict.fromkeys(["position", "segments", "fault"], lit("clash"))
    )


def test_assembles_segments_with_loss_flags(spark):
    rows = [(1, 7, "assistant", "A & </s>"), (1, 2, "user", None)]
    (chat,) = assemble(format_turns(create_turns_df(spark, rows))).collect()
    assert chat.text == "<s>[INST][/INST][REPLY]A &0; &2;</s>"
    assert [segment.text for segment in chat.segments if segment.loss] == ["A &0; &2;"]
    assert chat.fault is None

    (chat,) = assemble(
        format_turns(create_turns_df(spark, rows), TOOL_TEMPLATE), TOOL_TEMPLATE
    ).collect()
    assert [s.text for s in chat.segments if s.loss] == ["A &0; </s>", "<|end|>\n"]


def test_validation_reports_first_error(strained):
    role_names = {
        "s": "system",
        "u": "user",
        "a": "assistant",
        "x": "narrator",
        "-": None,
    }
    cases = {
        "ua": None,
        "s" + "ua" * 30: None,
        "uau": "unfinished",
        "a": "out_of_order",
        "uua": "out_of_order",
        "ua" * 20 + "sua": "out_of_order",
        "uxa": "unknown_role",
        "-ua": "unknown_role",
    }
    rows = [
        (n, t, role_names[r], "")
        for n, case in enumerate(cases)
        for t, r in enumerate(case)
    ]
    rows += [(20, None, "user", ""), (20, 1, "assistant", "")] + [
        (21, 0, "user", "")
    ] * 30
    expected = [*enumerate(cases.values()), (20, "missing_turn"), (21, "repeated_turn")]
    assert (
        collect_sorted_rows(
            validate(format_turns(create_turns_df(strained, rows[::-1])))
        )
        == expected
    )


def test_breaks_turn_ties_by_role_and_text_under_skew(strained):
    tied_turns = [("user", "b"), ("user", "a"), ("assistant", "d"), ("assistant", "c")]
    rows = [(1, 0, *turn) for turn in tied_turns] + [(2, 0, "user", "again")] * 30
    chat = assemble(format_turns(create_turns_df(strained, rows))).where("conv_id = 1")
    assert chat.select(INSTRUCTION_TEMPLATE.parse("text")).first()[0] == sorted(
        tied_turns
    )


@pytest.mark.parametrize("template", [INSTRUCTION_TEMPLATE, TOOL_TEMPLATE])
def test_arbitrary_turns_round_trip(spark, template):
    rng = random.Random(1)
    parts = [
        *template.controls,
        *"&;<>[]|/s012\n😀",
        "&1;",
        "&0;",
        "INST",
        "user",
        "go|>",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(parts, k=rng.randrange(12)))

    rows = [
        (rng.choice([None, *range(40)]), rng.randrange(9), role, text)
        for text in [
            *EDGE_CASE_TEXTS,
            "long " * 200_000,
            *(make_adversarial_text() for _ in range(400)),
        ]
        for role in [
            rng.choice(
                [*template.roles, *template.roles, None, make_adversarial_text()]
            )
        ]
    ]
    chats = assemble(format_turns(create_turns_df(spark, rows), template), template)
    for conv_id, parsed in chats.select("conv_id", template.parse("text")).collect():
        expected = sorted(
            (n, role or "", text or "") for c, n, role, text in rows if c == conv_id
        )
        assert parsed == [turn[1:] for turn in expected]


@pytest.mark.parametrize("control", ["", "&x", "1x", "[IN", "]x", "aba"])
def test_rejects_control_strings_that_cannot_be_escaped_safely(control):
    with pytest.raises(ValueError):
        replace(
            INSTRUCTION_TEMPLATE, controls=[*INSTRUCTION_TEMPLATE.controls, control]
        )


def test_empty_input_uses_one_shuffle_and_no_python_udfs(spark):
    chats = assemble(format_turns(create_turns_df(spark, [])))
    plan = get_physical_plan(chats)
    assert plan.count("Arguments: hashpartitioning") == 1
    assert not re.search("EvalPython|InArrow|InPandas", plan)
    assert chats.isEmpty()
