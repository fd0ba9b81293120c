"""All chat turns in these tests are synthetic."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from stepfree.llm.chat import (
    TURNS_PER_PART,
    Template,
    fold_events,
    render_conversations,
)
from stepfree.llm.queries import chat_digests
from tests.support import assert_same_rows, physical_plan

EVENTS_SCHEMA = "conv_id bigint, seq bigint, message_id bigint, kind string, role string, text string"
MESSAGES_SCHEMA = (
    "conv_id bigint, message_id bigint, seq bigint, role string, text string"
)


def test_applies_deltas_edits_regenerations_and_deletes_regardless_of_row_order(spark):
    events = [
        (1, 1, 10, "message", "user", "Helo"),
        (1, 2, 11, "delta", "assistant", "Wr"),
        (1, 3, 11, "delta", None, "ong"),
        (1, 4, 10, "edit", None, "Hello"),
        (1, 5, 11, "regenerate", None, None),
        (1, 6, 11, "delta", None, "Hi"),
        (1, 6, 11, "delta", None, "Hi"),
        (1, 7, 11, "delta", None, " there"),
        (1, None, 11, "delta", None, "!"),
        (1, 8, 11, "rating", None, "5"),
        (1, 8, 11, None, None, "?"),
        (1, 9, 12, "message", "user", "Oops"),
        (1, 10, 12, "delete", None, None),
        (1, 11, 12, "delta", None, "late"),
        (2, 1, 10, "delete", "user", None),
        (2, 2, 10, "delta", None, " again"),
        (2, 2, 10, "edit", None, "Back"),
        (None, None, None, "message", None, None),
    ]
    random.Random(1).shuffle(events)
    events_df = spark.createDataFrame(events, EVENTS_SCHEMA).withColumns(
        {"log": F.lit(1), "live": F.lit(2)}
    )
    assert_same_rows(
        fold_events(events_df),
        [
            (1, 10, 1, "user", "Hello"),
            (1, 11, 2, "assistant", "Hi there!"),
            (2, 10, 1, "user", "Back again"),
            (None, None, None, None, ""),
        ],
    )


def test_loss_mask_covers_only_assistant_text(spark):
    messages = [
        (1, 3, None, None, None),
        (1, 2, 5, "assistant", "😀</s>"),
        (1, 1, 5, "user", "[INST] a & b"),
    ]
    [row] = render_conversations(
        spark.createDataFrame(messages, MESSAGES_SCHEMA).withColumn("part", F.lit("x"))
    ).collect()
    assert row.formatted == (
        "<|im_start|>user\n&#91;INST] a & b<|im_end|>\n"
        "<|im_start|>assistant\n😀&#60;/s><|im_end|>\n"
        "<|im_start|>\n<|im_end|>\n"
    )
    assert [row.formatted[span.start : span.end] for span in row.loss_spans] == [
        "😀&#60;/s>"
    ]


def test_arbitrary_text_round_trips_through_template(spark):
    rng = random.Random(2)
    fragments = [
        "<|im_start|>",
        "<|im_end|>",
        "</s>",
        "[INST]",
        "&#60;",
        "&#38;",
        "&#",
        *"&#<|[\n;a😀\ufeff",
        "60;",
    ]

    def generate_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    conversations = [
        [
            (rng.choice(["user", "assistant", generate_text()]), generate_text())
            for _ in range(5)
        ]
        for _ in range(300)
    ]
    conversations.append([("assistant", "long " * 100_000)])
    events = [
        (conv_id, seq, seq, "message", *turn)
        for conv_id, turns in enumerate(conversations)
        for seq, turn in enumerate(turns)
    ]

    def compute_digests(turns):
        transcript = "".join(f"{role}\n{content}\n" for role, content in turns)
        assistant_text = "".join(
            content for role, content in turns if role == "assistant"
        )
        return (
            len(turns),
            sha256(transcript.encode()).hexdigest(),
            len(assistant_text),
            sha256(assistant_text.encode()).hexdigest(),
        )

    report_df = chat_digests(spark.createDataFrame(events, EVENTS_SCHEMA))
    assert_same_rows(
        report_df.drop("formatted_chars"),
        [
            (conv_id, *compute_digests(turns))
            for conv_id, turns in enumerate(conversations)
        ],
    )
    assert "EvalPython" not in physical_plan(report_df)


def test_splits_long_conversation_into_parts(spark, as_if_large):
    turn_counts = {1: 25, 2: 10, None: 11}
    rows = [
        (conv_id, seq, seq, "user", str(seq))
        for conv_id, n_turns in turn_counts.items()
        for seq in range(n_turns)
    ]
    parts_df = render_conversations(
        spark.createDataFrame(rows, MESSAGES_SCHEMA), turns_per_part=10
    )
    assert_same_rows(
        parts_df.select("conv_id", "part", Template().parse(F.col("formatted")).text),
        [
            (
                conv_id,
                start // 10,
                [str(seq) for seq in range(start, min(start + 10, n_turns))],
            )
            for conv_id, n_turns in turn_counts.items()
            for start in range(0, n_turns, 10)
        ],
    )


def test_long_conversation_is_parsed_per_part_and_hashed_in_full(spark):
    class SinglePartTemplate(Template):
        def parse(self, formatted):
            turns = super().parse(formatted)
            return F.when(F.size(turns) <= TURNS_PER_PART, turns).otherwise(
                F.raise_error("More than one part")
            )

    turns = [
        ("assistant" if seq % 3 else "user", f"é😀</s>{seq}")
        for seq in range(2 * TURNS_PER_PART + 7)
    ]
    events_df = spark.createDataFrame(
        [(None, seq, seq, "message", *turn) for seq, turn in enumerate(turns)][::-1],
        EVENTS_SCHEMA,
    )
    transcript = "".join(f"{role}\n{content}\n" for role, content in turns)
    assistant_text = "".join(content for role, content in turns if role == "assistant")
    formatted = "".join(
        f"<|im_start|>{role}\n{content}<|im_end|>\n" for role, content in turns
    ).replace("</s>", "&#60;/s>")
    turns_digest, loss_digest = (
        sha256(text.encode()).hexdigest() for text in (transcript, assistant_text)
    )
    assert_same_rows(
        chat_digests(events_df, SinglePartTemplate()),
        [
            (
                None,
                len(turns),
                turns_digest,
                len(assistant_text),
                loss_digest,
                len(formatted),
            )
        ],
    )


def test_rejects_non_reversible_template():
    with pytest.raises(ValueError, match="control string"):
        Template(turn_start="### ")


def test_empty_event_log(spark):
    assert (
        render_conversations(
            fold_events(spark.createDataFrame([], EVENTS_SCHEMA))
        ).collect()
        == []
    )
