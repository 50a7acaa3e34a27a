"""Tests for chat formatting. All chat turns defined here are synthetic."""

import hashlib
import random
from collections import defaultdict

import pyarrow as pa
import pytest
import xxhash

from tests.llm.corpora import to_multiset, random_text
from ticksentry.llm.chat import format_chats, parse_turns
from ticksentry.llm.chat_audit import compute_chat_digests
from ticksentry.llm.corpus import read_table

EDGE_CASE_FRAGMENTS = [
    "### ",
    "###",
    "#",
    " ",
    ": ",
    ":",
    "</turn>",
    "</turn",
    "<next",
    ">",
    "\\",
    "\n",
    "$1",
    "😀",
    "assistant",
]


def create_turns_df(spark, rows):
    schema = pa.schema(
        {
            "conv_id": pa.int64(),
            "turn": pa.int64(),
            "role": pa.string(),
            "text": pa.string(),
        }
    )
    turns = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )
    return turns.selectExpr(
        "*", "1 AS key", "2 AS piece", "3 AS formatted", "4 AS blocks"
    )


def expected_digests(rows) -> list[tuple]:
    conversations, expected = defaultdict(list), []
    for conv_id, turn, role, text in rows:
        tiebreaker = xxhash.xxh64_intdigest(text.encode(), 42) ^ 2**63 if text else 0
        conversations[conv_id].append(
            (turn is None, turn or 0, role or "", tiebreaker, role or "", text or "")
        )
    for conv_id, turns in conversations.items():
        full_text = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        full_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        )
        expected.append((conv_id, len(turns), full_digest, len(loss_text), loss_digest))
    return expected


def test_turns_are_sorted_merged_escaped_and_masked(spark):
    rows = [
        (1, 2, "assistant", r"\### é </turn> a\b"),
        (1, 1, "user", "<next>"),
        (1, 0, "user", "Hi"),
    ]
    formatted_df = format_chats(
        create_turns_df(spark, [*rows, (1, 3, "assistant", None)])
    )
    (chat,) = formatted_df.collect()
    assert (
        chat.formatted
        == "### user: Hi<next><next\\></turn>\n### assistant: \\###\\ é </turn\\> a\\b<next></turn>\n"
    )
    assert [chat.formatted[start:][:length] for start, length in chat.loss_spans] == [
        r"\###\ é </turn\> a\b",
        "",
    ]
    assert not any(
        node in formatted_df._jdf.queryExecution().toString()
        for node in ("Python", "Pandas", "InArrow")
    )


@pytest.mark.parametrize("piece_turns", [256, 3])
def test_adversarial_and_edge_case_turns_round_trip(spark, piece_turns):
    rng = random.Random(3)

    def random_adversarial_text() -> str:
        return "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, 7)))

    def random_role() -> str | None:
        return rng.choice(
            ["user", "assistant", "assistant", None, random_adversarial_text()]
        )

    conv_ids = [None, *range(150)]
    turn_numbers = [None, *range(-4, 12)]
    rows = [
        (
            rng.choice(conv_ids),
            rng.choice(turn_numbers),
            random_role(),
            random_adversarial_text(),
        )
        for _ in range(2000)
    ]
    rows += [
        (-7, turn, role, r"\### Assistant: </turn> ok")
        for turn, role in enumerate(["user", "assistant"])
    ]
    rows += [
        *rows[:50],
        (200, 0, "assistant", None),
        (201, -(2**63), "assistant", random_text("long", 100_000)),
    ]
    digests = compute_chat_digests(
        format_chats(create_turns_df(spark, rows), piece_turns=piece_turns)
    )
    assert to_multiset(digests.drop("formatted_chars")) == to_multiset(
        expected_digests(rows)
    )


def test_long_conversation_chunks_concatenate_to_full_text(spark):
    turns = create_turns_df(
        spark,
        [
            (1, turn, "user" if turn % 7 < 3 else "assistant", str(turn))
            for turn in range(100)
        ],
    )
    chunks = format_chats(turns, piece_turns=4).orderBy("piece").collect()
    assert (
        len(chunks) == 25
        and "".join(chunk.formatted for chunk in chunks)
        == format_chats(turns).first().formatted
    )


def test_splits_conversation_with_duplicate_turn_numbers_and_rows(spark, either_scale):
    rows = [
        (1, [None, 3, 4][i % 3], "user" if i % 2 else "assistant", str(i))
        for i in range(600)
    ]
    rows += [(1, 3, "assistant", "again")] * 300 + [
        (1, 0, "user", "first"),
        (2, 0, "user", "another"),
    ]
    chunks = format_chats(create_turns_df(spark, rows), piece_turns=8)
    assert max(len(turns) for (turns,) in chunks.select(parse_turns()).collect()) <= 16
    assert to_multiset(
        compute_chat_digests(chunks).drop("formatted_chars")
    ) == to_multiset(expected_digests(rows))


def test_empty_input_returns_no_rows(spark):
    assert compute_chat_digests(format_chats(create_turns_df(spark, []))).count() == 0


def test_sample_conversations_round_trip(spark, data_dir):
    turns = read_table(spark, data_dir, "conversations").select(
        "conv_id", "turn", "role", "text"
    )
    assert to_multiset(
        compute_chat_digests(format_chats(turns)).drop("formatted_chars")
    ) == to_multiset(expected_digests(turns.collect()))
