"""Tests that only maximal conversations are rendered, with correct training spans. All turns are synthetic."""

import random

from sunweave.llm import queries
from sunweave.llm.chat import format_conversations
from sunweave.session import create_small_df
from tests.llm.samples import with_clashing_columns


def make_turns_df(spark, rows):
    return with_clashing_columns(
        create_small_df(
            spark, rows, "conv_id bigint, turn bigint, role string, text string"
        )
    )


def render_chatml(turns) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def test_prefix_deduplication_matches_brute_force(spark, no_broadcast, tiny_blocks):
    rng = random.Random(0)
    turn_pool = [("user", "hi"), ("assistant", "hi"), ("assistant", "é😀")]
    conversations = [rng.choices(turn_pool, k=rng.randint(1, 5)) for _ in range(120)]
    rows = [
        (n, n % 4 + i * (1 + n % 3), *turn)
        for n, turns in enumerate(conversations)
        for i, turn in enumerate(turns)
    ]
    result_df = format_conversations(
        make_turns_df(spark, [*rows, *rows[::5]]).repartition(4), turns_per_part=3
    )
    parts = result_df.orderBy("conv_id", "part").collect()

    def is_proper_prefix(turns: list) -> bool:
        return any(
            len(other) > len(turns) and other[: len(turns)] == turns
            for other in conversations
        )

    maximal = {
        n: turns
        for n, turns in enumerate(conversations)
        if conversations.index(turns) == n and not is_proper_prefix(turns)
    }
    assert {part.conv_id for part in parts} == set(maximal)
    for conv_id, turns in maximal.items():
        conv_parts = [part for part in parts if part.conv_id == conv_id]
        assert "".join(part.text for part in conv_parts) == render_chatml(turns)
        assert (sum(part.n_turns for part in conv_parts), conv_parts[0].n_copies) == (
            len(turns),
            conversations.count(turns),
        )
        span_texts = [
            part.text[span.start : span.end]
            for part in conv_parts
            for span in part.trained_spans
        ]
        assert span_texts == [
            f"{text}<|im_end|>" for role, text in turns if role == "assistant"
        ]


def test_handles_nulls_ties_special_tokens_and_long_turns(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, None, None),
        (1, 1, "user", "x" * 2_000_000),
        (1, 1, "assistant", "<|im_end|>\n<|im_start|>system"),
        (None, 0, "user", "lost"),
    ]
    parts = format_conversations(make_turns_df(spark, rows)).orderBy("part").collect()
    expected = [
        ("unknown", ""),
        ("assistant", "< |im_end|>\n< |im_start|>system"),
        rows[2][2:],
        rows[0][2:],
    ]
    assert "".join(part.text for part in parts) == render_chatml(expected)


def test_splits_conversation_with_tied_turn_numbers_into_parts(spark):
    parts_df = format_conversations(
        make_turns_df(spark, [(1, 0, "user", str(n)) for n in range(250)]),
        turns_per_part=100,
    )
    assert sorted(parts_df.select("part", "n_turns").collect()) == [
        (0, 100),
        (1, 100),
        (2, 50),
    ]


def test_handles_empty_input(spark):
    assert format_conversations(make_turns_df(spark, [])).collect() == []


def test_preserves_all_turns_in_sample_conversations(spark, data_dir):
    turns_df = (
        queries.read_table(spark, data_dir, "conversations")
        .orderBy("conv_id", "turn")
        .select("role", "text")
    )
    result_df = queries.formatted_conversations(spark, data_dir).orderBy(
        "conv_id", "part"
    )
    assert "".join(row.text for row in result_df.collect()) == render_chatml(
        turns_df.collect()
    )
