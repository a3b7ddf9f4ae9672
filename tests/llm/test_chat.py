"""Chat formatting tests: hand-written cases and exact round trips on synthetic conversations."""

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from dinwatch.llm.chat import escape, expand_replies, unescape
from dinwatch.llm.queries import chat_digests
from tests.builders import table
from tests.llm.corpora import (
    uses_python_worker,
    read_sample_rows,
    with_conflicting_columns,
)

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
FRAGMENTS = [
    "<",
    ">",
    "\\",
    "/",
    "turn",
    "text",
    "<turn>",
    "</turn>",
    "<text>",
    "\n",
    "$1",
    "😀",
]


def generate_adversarial_text(seed):
    rng = random.Random(seed)
    return "".join(rng.choices(FRAGMENTS, k=rng.randrange(9)))


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_expands_each_reply_into_example_with_preceding_turns(spark):
    messages = [
        ("user", "Hi"),
        ("assistant", "Yes?"),
        ("assistant", "😀"),
        ("user", "Bye"),
    ]
    turns_df = table(
        spark, [(1, n, *turn) for n, turn in enumerate(messages)][::-1], TURNS_SCHEMA
    )
    first, second = expand_replies(turns_df).collect()
    assert first.text == "<turn>user<text>Hi</turn>\n<turn>assistant<text>Yes?</turn>\n"
    assert second.text == first.text + "<turn>assistant<text>😀</turn>\n"
    assert [e.text[e.loss_start : e.loss_end] for e in (first, second)] == [
        "Yes?",
        "😀",
    ]
    assert [(e.n_turns, e.is_whole) for e in (first, second)] == [
        (2, False),
        (3, False),
    ]
    last = expand_replies(turns_df, keep_unanswered=True).collect()[-1]
    assert (last.n_turns, last.is_whole, last.loss_end - last.loss_start) == (
        4,
        True,
        0,
    )


@pytest.mark.parametrize("conv_id", [1, None])
def test_distributes_long_conversation_across_partitions(spark, conv_id):
    messages = [(["user", "assistant"][n % 2], f"😀{n:04}") for n in range(2001)]
    messages = messages if conv_id else sorted(messages)
    rows = [(conv_id, conv_id and n * 1000, *turn) for n, turn in enumerate(messages)]
    examples_df = expand_replies(
        table(spark, rows[::-1], TURNS_SCHEMA), keep_unanswered=True
    )
    actual = examples_df.withColumns(
        {"text": F.sha2("text", 256), "task": F.spark_partition_id()}
    )
    actual = actual.drop("conv_id").collect()
    expected, transcript = [], ""
    for n, (role, text) in enumerate(messages, 1):
        transcript += f"<turn>{role}<text>{text}</turn>\n"
        end = len(transcript) - len("</turn>\n")
        if role == "assistant":
            expected.append((n, sha256(transcript), end - len(text), end, False))
    expected.append((len(messages), sha256(transcript), end, end, True))
    assert sorted(row[:5] for row in actual) == expected
    assert max(Counter(row.task for row in actual).values()) < len(actual) / 2


def test_escape_round_trips_and_preserves_non_marker_text(spark):
    texts = [generate_adversarial_text(seed) for seed in range(3000)] + [
        "a < b \\ <b>c</b>"
    ]
    escaped_df = table(spark, zip(texts), "text string").select(
        escape(F.col("text")).alias("safe")
    )
    rows = escaped_df.select("safe", unescape(F.col("safe")).alias("back")).collect()
    assert [row.back for row in rows] == texts
    assert not any(
        marker in row.safe for row in rows for marker in ("<turn>", "</turn>", "<text>")
    )
    assert rows[-1].safe == texts[-1]


def test_conversations_round_trip(spark):
    rows = [tuple(row.values()) for row in read_sample_rows("conversations")]
    rows += [
        (
            -1,
            n,
            ["assistant", generate_adversarial_text(-n)][n % 2],
            generate_adversarial_text(n),
        )
        for n in range(300)
    ]
    rows += [(-2, None, "assistant", None), (-2, 1, None, "b"), (-2, 1, "user", "")]
    rows += [(-3, 0, "", "")] + [(None, 0, "assistant", "long " * 100_000)] * 2
    expected = {}
    for conv_id in {row[0] for row in rows}:
        turns = [
            (n is None, n, role or "", text or "")
            for c, n, role, text in rows
            if c == conv_id
        ]
        transcript = "".join(f"{role}\n{text}\n" for _, _, role, text in sorted(turns))
        replies = "".join(
            text for _, _, role, text in sorted(turns) if role == "assistant"
        )
        expected[conv_id] = (
            len(turns),
            sha256(transcript),
            len(replies),
            sha256(replies),
        )
    digests_df = chat_digests(
        with_conflicting_columns(table(spark, rows, TURNS_SCHEMA))
    )
    assert {row.conv_id: tuple(row[1:5]) for row in digests_df.collect()} == expected
    assert not uses_python_worker(digests_df)


def test_empty_input_returns_no_digests(spark):
    assert chat_digests(table(spark, [], TURNS_SCHEMA)).collect() == []
