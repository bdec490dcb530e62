"""Chat formatting tests. All turns are synthetic, and many attempt to inject the template's special tokens."""

import random
from hashlib import sha256
from itertools import starmap

import pytest
from pyspark.sql import functions as F

from millrace.llm.chat import ChatTemplate, audit_conversations, format_conversations
from millrace.llm.tables import SCHEMAS
from millrace.session import create_small_dataframe
from tests.llm.corpora import LONG_TEXT
from tests.support import assert_rows_equal, get_executed_plan

SPECIAL_TOKENS = [
    "</s>",
    "<s>",
    "[INST]",
    "[/INST]",
    "<<SYS>>",
    "<</SYS>>",
    "[TURN]",
    "[/TURN]",
    "<|end|>",
]
FRAGMENTS = [*SPECIAL_TOKENS, "/s>", *"<[\\\n$ a😀"]
ROLES = ["user", "assistant", "system", "tool", "odd\nrole </s> 100%", ""]
PIPE_TEMPLATE = ChatTemplate(
    {"user": ("<|user|>", "<|end|>"), "assistant": ("<|bot|>", "<|end|>")},
    ("<|other|>", "<|end|>"),
)


def create_conversations_df(spark, rows):
    return create_small_dataframe(spark, rows, SCHEMAS["conversations"])


def audit(conv_id: int | None, turns: list[tuple[str, str]]) -> tuple:
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    return (
        conv_id,
        len(turns),
        sha256(transcript.encode()).hexdigest(),
        len(loss_text),
        sha256(loss_text.encode()).hexdigest(),
    )


@pytest.mark.parametrize("template", [ChatTemplate(), PIPE_TEMPLATE])
def test_random_turns_round_trip(spark, template):
    rng = random.Random(6)

    def generate_turn() -> tuple[str, str]:
        return rng.choice(ROLES), "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 7)))

    conversations = [
        [generate_turn() for _ in range(rng.randint(1, 6))] for _ in range(800)
    ]
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in enumerate(conversations)
        for i, turn in enumerate(turns)
    ]
    result = audit_conversations(
        format_conversations(create_conversations_df(spark, rows[::-1]), template),
        template,
    )
    assert_rows_equal(
        result.drop("formatted_chars", "n_escaped"),
        starmap(audit, enumerate(conversations)),
    )


def test_applies_minimal_escaping_per_turn(spark):
    rows = [
        (1, 0, "system", "a < b[0]"),
        (1, 1, "user", "a < b </s>"),
        (1, 2, "assistant", r"[0] <\/s>"),
    ]
    result = format_conversations(create_conversations_df(spark, rows))
    row = result.first()
    assert row.formatted.splitlines() == [
        "<<SYS>>a < b[0]<</SYS>>",
        r"[INST]a < b <\/s>[/INST]",
        r"<s>[\0] <\\/s></s>",
    ]
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [
        r"[\0] <\\/s>"
    ]
    assert row.n_escaped == 2
    plan = get_executed_plan(result)
    assert "Python" not in plan and plan.count("Exchange") == 1


def test_concatenated_parts_match_full_conversation(spark):
    turns = create_conversations_df(
        spark, [(1, i, ROLES[i % 2], f"text {i}") for i in range(50)]
    )
    parts = sorted(format_conversations(turns, turns_per_part=8).collect())
    assert len(parts) == 7
    assert (
        "".join(part.formatted for part in parts)
        == format_conversations(turns).first().formatted
    )


@pytest.mark.parametrize("turns_per_part", [1, 7, None])
def test_audit_is_independent_of_part_size(spark, turns_per_part):
    turns = [(ROLES[i % 3], f"é {i} {SPECIAL_TOKENS[i % 9]}") for i in range(40)]
    rows = [
        (conv_id, i, *turn)
        for conv_id in (1, None)
        for i, turn in zip([*range(-9, 30), None], turns)
    ]
    parts = format_conversations(
        create_conversations_df(spark, [*rows, (2, 0, *turns[1])]),
        turns_per_part=turns_per_part,
    )
    result = audit_conversations(parts).drop("formatted_chars", "n_escaped")
    assert_rows_equal(
        result, [audit(1, turns), audit(None, turns), audit(2, turns[1:2])]
    )


def test_long_conversation_is_distributed_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    turns = create_conversations_df(
        spark, [(1, i, ROLES[i % 2], "same text") for i in range(20_000)]
    )
    chars_per_partition = (
        format_conversations(turns)
        .groupBy(F.spark_partition_id())
        .agg(F.sum(F.length("formatted")))
    )
    sizes = [size for _, size in chars_per_partition.collect()]
    assert max(sizes) < sum(sizes) / 3


def test_parser_returns_null_for_malformed_turns(spark):
    texts = create_small_dataframe(
        spark,
        [("stray [INST]a[/INST]\n",), ("[INST]a</s>\n",), ("<s>cut",)],
        "formatted string",
    )
    assert all(
        None in row[0]
        for row in texts.select(ChatTemplate().parse(F.col("formatted"))).collect()
    )


def test_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", None),
        *[(1, 1, "assistant", "twice")] * 2,
        (1, 1, None, "no role"),
        (None, 0, "assistant", LONG_TEXT),
    ]
    turns = create_conversations_df(spark, rows).withColumns(
        dict.fromkeys(["body", "part", "turns", "formatted"], F.lit(0))
    )
    expected_turns = [
        ("user", ""),
        ("", "no role"),
        ("assistant", "twice"),
        ("assistant", "twice"),
        ("user", "last"),
    ]
    result = audit_conversations(format_conversations(turns)).drop(
        "formatted_chars", "n_escaped"
    )
    assert_rows_equal(
        result, [audit(1, expected_turns), audit(None, [("assistant", LONG_TEXT)])]
    )


def test_empty_table(spark):
    assert (
        audit_conversations(
            format_conversations(create_conversations_df(spark, []))
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    "markers", [("<a>", "<a>>"), ("user:", "</u>"), ("[TURN]", "</u>")]
)
def test_rejects_ambiguous_templates(markers):
    with pytest.raises(ValueError, match="marker"):
        ChatTemplate({"user": markers})
