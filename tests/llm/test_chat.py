"""Tests for chat formatting. All conversation turns are synthetic."""

import random
import re

from pyspark.sql import functions as F

from curbcast.llm.chat import format_conversations, extract_masked_texts, parse_turns
from curbcast.sources.local import create_local_df
from tests.llm.corpus import physical_plan, with_conflicting_columns


def make_conversations_df(spark, rows):
    return with_conflicting_columns(
        create_local_df(
            spark, rows, "conv_id BIGINT, turn INT, role STRING, text STRING"
        )
    )


def collect_decoded(formatted_df) -> list:
    text = F.col("formatted")
    turns = parse_turns(text, F.col("continues"))
    decoded_columns = {
        "turns": turns,
        "trained": extract_masked_texts(text, F.col("loss_mask")),
    }
    return (
        formatted_df.withColumns(decoded_columns).orderBy("conv_id", "part").collect()
    )


def test_merges_consecutive_turns_with_same_role(spark):
    rows = [(1, 3, "assistant", "b<|"), (1, 1, "user", "😀"), (1, 2, "assistant", "a")]
    formatted_df = format_conversations(make_conversations_df(spark, rows))
    (row,) = formatted_df.collect()
    assert row.formatted == (
        "<|im_start|>user\n😀<|im_end|>\n<|im_start|>assistant\na<|im_sep|>b<\\|<|im_end|>\n"
    )
    assert [row.formatted[start:end] for start, end in row.loss_mask] == ["a", "b<\\|"]
    assert not re.search("Python|Arrow|Pandas", physical_plan(formatted_df))


def test_adversarial_texts_and_roles_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        "<|im_start|>",
        "<|im_end|>",
        "<|im_sep|>",
        "<|newline|>",
        *"<|\\\n>a😀$",
        "assistant",
    ]

    def generate_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    conversations = [
        [
            (rng.choice(["user", "assistant", generate_text()]), generate_text())
            for _ in range(1 + conv_id % 7)
        ]
        for conv_id in range(300)
    ]
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in enumerate(conversations)
        for i, turn in enumerate(turns)
    ]
    rng.shuffle(rows)
    actual = collect_decoded(format_conversations(make_conversations_df(spark, rows)))
    for row, turns in zip(actual, conversations, strict=True):
        assert list(map(tuple, row.turns)) == turns
        assert row.trained == [text for role, text in turns if role == "assistant"]


def test_handles_nulls_ties_and_duplicate_rows(spark):
    turns = [
        (None, "user", "last"),
        (1, "user", "b"),
        (1, "user", "a"),
        (1, "user", "a"),
        (0, None, None),
    ]
    (row,) = collect_decoded(
        format_conversations(
            make_conversations_df(spark, [(None, *turn) for turn in turns])
        )
    )
    assert list(map(tuple, row.turns)) == [
        ("", ""),
        *(("user", text) for text in ("a", "a", "b", "last")),
    ]
    assert (row.conv_id, row.part, row.loss_mask) == (None, 0, [])
    assert format_conversations(make_conversations_df(spark, [])).isEmpty()


def test_splits_only_oversized_conversations(spark):
    turns = [
        ("assistant" if i % 3 else "user", f"turn {i} " * 9) for i in range(20_000)
    ]
    rows = [(1, i, *turn) for i, turn in enumerate(turns)]
    rows += [(0, 0, "user", "é" * 200_000), (0, 10**9, "assistant", "b")]
    unsplit_row, *parts = collect_decoded(
        format_conversations(make_conversations_df(spark, rows), part_bytes=2**20)
    )
    assert (
        len(unsplit_row.turns),
        unsplit_row.trained,
        [row.part for row in parts],
    ) == (
        2,
        ["b"],
        [0, 1, 2, 3],
    )
    assert [tuple(turn) for row in parts for turn in row.turns] == turns


def test_concatenated_parts_match_unsplit_conversation(spark):
    roles = [
        "user",
        *["assistant"] * 9,
        "user",
        "assistant",
        *["a\n<|"] * 5,
        *[None] * 4,
    ]
    rows = [
        (conv_id, i, role, f"turn {i}")
        for conv_id in (None, 1)
        for i, role in enumerate(roles)
    ]
    turns_df = make_conversations_df(
        spark, [*rows, (1, 60, None, "late"), (1, None, None, "last")]
    )
    split_df = format_conversations(turns_df, part_bytes=150)
    unsplit_df = format_conversations(turns_df)
    parts = split_df.orderBy("part").collect()
    for unsplit_row in unsplit_df.collect():
        part_texts = [
            row.formatted for row in parts if row.conv_id == unsplit_row.conv_id
        ]
        assert len(part_texts) > 3 and "".join(part_texts) == unsplit_row.formatted
    parts, unsplit_rows = collect_decoded(split_df), collect_decoded(unsplit_df)
    for name in ("turns", "trained"):
        assert sum((row[name] for row in parts), []) == sum(
            (row[name] for row in unsplit_rows), []
        )
