"""Test message reconstruction and conversation rendering on synthetic chat logs."""

import random
import re
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from keyfold.llm import chat
from keyfold.session import create_small_df
from tests.llm.corpus import EDGE_CASE_TEXTS
from tests.support import assert_same_rows, get_physical_plan

EVENT_SCHEMA = "conv_id long, turn long, message_id long, seq long, kind string, role string, text string"
MESSAGE_SCHEMA = "conv_id long, turn long, message_id long, role string, text string"


def test_out_of_order_and_duplicate_events_match_ordered_replay(spark):
    rng, events, expected = random.Random(0), [], []
    for turn in range(200):
        text, is_deleted = "", False
        for seq in range(rng.randint(1, 12)):
            kind = rng.choice(
                [
                    chat.MESSAGE,
                    chat.EDIT,
                    chat.REGENERATE,
                    chat.DELETE,
                    *[chat.DELTA] * 6,
                ]
            )
            chunk = rng.choice(["a", "b ", "ü", "", None])
            events.append(
                (turn % 3, turn, 0, seq, kind, "assistant" if seq == 0 else None, chunk)
            )
            text = (text if kind == chat.DELTA else "") + (chunk or "")
            is_deleted = is_deleted if kind == chat.DELTA else kind == chat.DELETE
        expected += [] if is_deleted else [(turn % 3, turn, 0, "assistant", text)]
    events += rng.sample(events, 300)
    rng.shuffle(events)
    assert_same_rows(
        chat.reconstruct_messages(
            create_small_df(spark, events, EVENT_SCHEMA).repartition(4)
        ),
        expected,
    )


def test_handles_nulls_ties_unknown_event_kinds_and_extra_columns(spark):
    events = [
        (None, None, None, 1, chat.DELTA, None, "c"),
        (None, None, None, 1, chat.DELTA, None, "b"),
        (None, None, None, 1, chat.MESSAGE, None, "a"),
        (None, None, None, None, chat.DELTA, None, "early"),
        (None, None, None, 2, "typing", "user", "x"),
        (1, 1, 1, 1, None, "user", "x"),
    ]
    events_df = create_small_df(spark, events, EVENT_SCHEMA).withColumns(
        dict.fromkeys(["log", "start", "part", "offset"], F.lit(0))
    )
    assert_same_rows(
        chat.reconstruct_messages(events_df), [(None, None, None, "", "abc")]
    )
    assert (
        chat.render_conversations(chat.reconstruct_messages(events_df))
        .first()
        .formatted
        == "<|role|><|text|>abc</s>"
    )
    assert (
        chat.compute_conversation_digests(
            chat.render_conversations(chat.reconstruct_messages(events_df.limit(0)))
        ).collect()
        == []
    )


def test_renders_expected_format_and_loss_mask(spark):
    rows = [(1, 1, 0, "assistant", "😀</s>"), (1, 0, 0, "user", "[INST]\\")]
    [part] = chat.render_conversations(
        create_small_df(spark, rows, MESSAGE_SCHEMA)
    ).collect()
    assert (
        part.formatted
        == r"<|role|>user<|text|>[\INST]\\</s><|role|>assistant<|text|>😀<\/s></s>"
    )
    assert [
        part.formatted[start : start + length] for start, length in part.loss_mask
    ] == [r"😀<\/s>"]


@pytest.mark.parametrize("turns_per_part", [3, chat.TURNS_PER_PART])
def test_adversarial_and_edge_case_texts_round_trip(spark, turns_per_part):
    rng = random.Random(1)
    template = chat.ChatTemplate()
    fragments = [
        *template.controls,
        "<",
        "</s",
        "s>",
        "\\",
        "\\\\",
        "\n",
        "$0",
        "|text|>",
        "😀",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(6))) for _ in range(400)),
    ]
    turns = [(rng.choice(["assistant", "user", "</s>", None]), text) for text in texts]
    messages_df = create_small_df(
        spark,
        [(7, i // 2 - 5, i, *turn) for i, turn in enumerate(turns)],
        MESSAGE_SCHEMA,
    )
    parts_df = chat.render_conversations(
        messages_df.repartition(4), turns_per_part=turns_per_part
    )

    transcript = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
    assistant_text = "".join(text or "" for role, text in turns if role == "assistant")
    expected = (
        7,
        len(turns),
        sha256(transcript.encode()).hexdigest(),
        len(assistant_text),
        sha256(assistant_text.encode()).hexdigest(),
    )
    assert chat.compute_conversation_digests(parts_df).first()[:5] == expected
    assert (
        max(row.formatted.count("</s>") for row in parts_df.collect())
        < 4 * turns_per_part
    )
    assert not re.search("Python|Arrow", get_physical_plan(parts_df))


def test_template_rejects_markers_that_can_overlap():
    with pytest.raises(ValueError):
        chat.ChatTemplate(before_role="<<SYS>>")
