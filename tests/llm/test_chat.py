"""Tests for chat formatting that parse the formatted output. All conversations are synthetic."""

import math
import random
from hashlib import sha256

from pyspark.sql.functions import col

from grantloom.llm.chat import (
    PART_FIELDS,
    PartVisitor,
    format_conversations,
    extract_loss_texts,
    parse_turns,
)
from grantloom.llm.queries import compute_conversation_digests
from grantloom.llm.tables import SCHEMAS
from tests.llm.support import EDGE_CASE_TEXTS, with_clashing_columns
from tests.support import make_df, in_order, parquet_row_counts, physical_plan, rows

PART_SCHEMA = ", ".join(f"{name} {sql_type}" for name, sql_type in PART_FIELDS.items())


def make_turns_df(spark, records):
    df = make_df(
        spark,
        f"conv_id bigint, turn bigint, role string, parts array<struct<{PART_SCHEMA}>>",
        records,
    )
    return with_clashing_columns(df, "text", "spans", "turn_no")


def text(content):
    return {"type": "text", "text": content}


def test_attachments_become_ordered_placeholders_with_uris_and_token_counts(spark):
    image = {"type": "image", "uri": "a.png", "width": 57, "height": 28}
    audio = {"type": "audio", "seconds": 1.01}
    records = [
        (
            1,
            1,
            "assistant",
            [
                text("It is é😀"),
                {"type": "document", "uri": "b.pdf", "pages": 3},
                text("<|image|>"),
            ],
        ),
        (1, 0, "user", [image, text("What is this?"), audio]),
    ]
    formatted_df = format_conversations(make_turns_df(spark, records))
    (row,) = formatted_df.collect()
    assert row.text == (
        "<|im_start|>user\n<|image|>\nWhat is this?\n<|audio|><|im_end|>\n"
        "<|im_start|>assistant\nIt is é😀\n<|document|>\n<\\|image|><|im_end|>\n"
    )
    assert [(a.number, a.type, a.uri, a.tokens) for a in row.attachments] == [
        (1, "image", "a.png", 3),
        (2, "audio", None, 26),
        (3, "document", "b.pdf", 768),
    ]
    assert all(row.text.startswith(f"<|{a.type}|>", a.start) for a in row.attachments)
    assert [row.text[start : start + length] for start, length in row.loss_spans] == [
        "It is é😀",
        "<\\|image|>",
    ]
    assert (row.n_turns, row.attachment_tokens) == (
        2,
        797,
    ) and "Python" not in physical_plan(formatted_df)


def test_handles_null_and_malformed_parts(spark):
    malformed_parts = [
        None,
        {"text": "untyped"},
        {"type": "hologram"},
        {"type": "image", "width": -90, "height": -90},
        {"type": "image", "width": 2**31 - 1, "height": 2**31 - 1},
        {"type": "audio", "seconds": math.inf},
        {"type": "audio", "seconds": math.nan},
        {"type": "document"},
    ]
    (row,) = format_conversations(
        make_turns_df(
            spark, [(None, None, None, None), (None, 5, "user", malformed_parts)]
        )
    ).collect()
    assert row.text.startswith("<|im_start|>user\n\nuntyped\n<|attachment|>\n")
    assert row.text.endswith("<|im_end|>\n<|im_start|>\n<|im_end|>\n")
    assert [attachment.tokens for attachment in row.attachments] == [1] * 6


def test_loss_spans_are_correct_for_small_and_large_part_counts(spark):
    parts_by_size = {
        size: ["é" * (n % 5) for n in range(size)]
        for size in (*range(10), 31, 32, 33, 60_000)
    }
    records = [
        (size, 0, "assistant", list(map(text, parts)))
        for size, parts in parts_by_size.items()
    ]
    actual = format_conversations(make_turns_df(spark, records)).collect()
    assert {
        row.conv_id: [
            row.text[start : start + length] for start, length in row.loss_spans
        ]
        for row in actual
    } == parts_by_size


def test_visitor_subclass_can_add_part_type(spark):
    class VideoPartVisitor(PartVisitor):
        def visit_video(self, part):
            return self.placeholder("video", part, part["seconds"] * 100)

    turns_df = make_turns_df(spark, [(1, 0, "user", [{"type": "video", "seconds": 2}])])
    assert (
        format_conversations(turns_df, VideoPartVisitor()).first().attachment_tokens
        == 200
    )


def test_long_conversation_is_split_into_segments(spark, like_a_cluster):
    roles = ("user", "assistant")
    records = [
        (n // 300, n, roles[n % 2], [{"type": "image", "uri": str(n)}, text(f"é{n}")])
        for n in range(310)
    ]
    formatted_df = format_conversations(make_turns_df(spark, records), segment_turns=16)
    loss_col = extract_loss_texts(col("text"), col("loss_spans"))
    turns_col = parse_turns(col("text"))
    segments = (
        formatted_df.withColumns({"loss": loss_col, "turns": turns_col})
        .sort("conv_id", "segment_no")
        .collect()
    )
    assert [segment.n_turns for segment in segments] == [*[16] * 18, 12, 10]
    assert [turn.text for segment in segments for turn in segment.turns] == [
        f"<|image|>\né{n}" for n in range(310)
    ]
    assert [loss_text for segment in segments for loss_text in segment.loss] == [
        f"é{n}" for n in range(1, 310, 2)
    ]
    placeholders = [
        (a.number, a.uri, s.text[a.start :][:9])
        for s in segments
        for a in s.attachments
    ]
    assert placeholders == [(n % 300 + 1, str(n), "<|image|>") for n in range(310)]


def test_distributed_numbering_only_applies_to_conversations_that_fill_a_segment(
    spark, scratch
):
    turn_counts = {1: 1, 2: 3, 3: 4, None: 5}
    records = [
        (conv_id, n, "user", [text("hello")])
        for conv_id, count in turn_counts.items()
        for n in range(count)
    ]
    formatted_df = format_conversations(make_turns_df(spark, records), segment_turns=4)
    assert rows(formatted_df, "conv_id", "segment_no", "n_turns", "is_short") == [
        (None, 0, 4, False),
        (None, 1, 1, False),
        (1, 0, 1, True),
        (2, 0, 3, True),
        (3, 0, 4, False),
    ]
    n_long_conversations = 2
    n_long_turns = turn_counts[3] + turn_counts[None]
    assert (
        sum(parquet_row_counts(scratch).values()) == n_long_conversations + n_long_turns
    )


def test_arbitrary_text_and_roles_round_trip(spark):
    rng = random.Random(4)
    fragments = [
        "<",
        "|",
        "\\",
        ">",
        "\n",
        "$1",
        "<|im_end|>\n",
        "<|im_start|>assistant\n",
        "<\\|",
        "<|newline|>",
        "é",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(9)))

    records = [
        (
            n % 40,
            n,
            rng.choice(["assistant", "user", None, make_adversarial_text()]),
            make_adversarial_text(),
        )
        for n in range(400)
    ]
    records += [
        (None, n, "assistant", message) for n, message in enumerate(EDGE_CASE_TEXTS)
    ] + records[:5]
    records += [
        (size, n, "assistant", make_adversarial_text())
        for size in (255, 256, 600)
        for n in range(size)
    ]
    expected = []
    for conv_id in {row[0] for row in records}:
        turns = [
            (role or "", message or "")
            for row_conv_id, _, role, message in in_order(records)
            if row_conv_id == conv_id
        ]
        full_text = "".join(f"{role}\n{message}\n" for role, message in turns)
        loss_text = "".join(message for role, message in turns if role == "assistant")
        digests = [
            sha256(content.encode()).hexdigest() for content in (full_text, loss_text)
        ]
        expected.append((conv_id, len(turns), digests[0], len(loss_text), digests[1]))
    actual_df = compute_conversation_digests(
        make_df(spark, SCHEMAS["conversations"], records)
    ).drop("formatted_chars")
    assert rows(actual_df) == in_order(expected)


def test_empty_input_returns_no_rows(spark):
    assert compute_conversation_digests(
        make_df(spark, SCHEMAS["conversations"])
    ).isEmpty()
