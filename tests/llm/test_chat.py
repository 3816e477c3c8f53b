"""Tests for chat event aggregation and rendering. All conversations are synthetic."""

import hashlib
import random
import re

from tests.llm.support import with_conflicting_columns
from tests.support import sort_rows, get_physical_plan, tuples
from visadocket.llm import chat, queries

EVENT_SCHEMA = (
    "conv_id long, turn long, seq long, kind string, role string, text string"
)
CONTROL_FRAGMENTS = [*"#\\ben>:\n é😀", "###", "\\h", "</turn>", "</turn"]


def make_events_df(spark, rows):
    events = (
        spark.createDataFrame(rows, EVENT_SCHEMA)
        .coalesce(3)
        .selectExpr("*", "1 AS message")
    )
    return with_conflicting_columns(events.selectExpr("*", "'clash' AS part"))


def make_completed_conversation_df(spark, turns):
    """Build the event log for one conversation from (turn, role, text) tuples."""
    return make_events_df(
        spark, [(None, turn, 0, chat.MESSAGE, role, text) for turn, role, text in turns]
    )


def test_aggregation_matches_sequential_event_replay(spark):
    rng, events, messages = random.Random(0), [], {}
    kinds = [
        chat.MESSAGE,
        *[chat.DELTA] * 6,
        chat.EDIT,
        chat.REGENERATE,
        chat.DELETE,
        "ping",
        None,
    ]
    for seq in range(1500):
        key = rng.choice([None, *range(20)]), rng.choice([None, *range(8)])
        kind, role = rng.choice(kinds), rng.choice([None, None, "user", "assistant"])
        text = rng.choice([None, "", f"<{seq}>"])
        events += [(*key, seq, kind, role, text)] * rng.randint(1, 2)
        if kind in ("ping", None):
            continue
        prev_role, prev_text = messages.get(key, ("", ""))
        if kind == chat.DELETE or (kind == chat.DELTA and prev_text is None):
            text = None
        else:
            text = (prev_text if kind == chat.DELTA else "") + (text or "")
        messages[key] = role or prev_role, text
    rng.shuffle(events)
    expected = [
        (*key, role, text) for key, (role, text) in messages.items() if text is not None
    ]
    aggregated_df = chat.aggregate_message_events(
        make_events_df(spark, events), turns_per_part=3
    )
    assert tuples(aggregated_df.drop("part", "message")) == sort_rows(expected)


def test_handles_tied_and_null_sequence_numbers(spark):
    events = [
        (5, "delta", "b"),
        (5, "delta", "a"),
        (5, "edit", "new "),
        (None, "delta", "early"),
    ]
    rows = [(1, 0, seq, kind, "user", text) for seq, kind, text in events]
    assert tuples(
        chat.aggregate_message_events(make_events_df(spark, rows)), "text"
    ) == [("new ab",)]


def test_renders_template_and_loss_mask(spark):
    rows = [(1, "assistant", "é ### </turn>\\"), (0, "user", None), (-1, None, "x")]
    rendered_df = chat.render_conversations(
        chat.aggregate_message_events(make_completed_conversation_df(spark, rows))
    )
    assert get_physical_plan(rendered_df).count("Exchange") == 1
    (row,) = rendered_df.collect()
    assert row.formatted == (
        "### :\nx</turn>\n### user:\n</turn>\n### assistant:\né \\h \\e\\b</turn>\n"
    )
    ((start, length),) = row.loss_mask
    assert row.formatted.encode()[start : start + length].decode() == "é \\h \\e\\b"


def test_texts_with_control_markers_round_trip(spark):
    rng = random.Random(0)

    def generate_adversarial_text():
        return "".join(rng.choices(CONTROL_FRAGMENTS, k=rng.randrange(12)))

    turns = [
        (
            rng.choice(["assistant", generate_adversarial_text()]),
            generate_adversarial_text(),
        )
        for _ in range(3000)
    ]
    turns.append(("assistant", "long ### " * 300_000))
    events = make_completed_conversation_df(
        spark, [(index, *turn) for index, turn in enumerate(turns)]
    )
    single_part_df = chat.render_conversations(
        chat.aggregate_message_events(events, turns_per_part=10_000)
    )
    formatted, parsed_turns, masked_texts = single_part_df.select(
        single_part_df.formatted,
        chat.parse_turns(single_part_df.formatted),
        chat.extract_masked_texts(single_part_df.formatted, single_part_df.loss_mask),
    ).first()
    assert list(map(tuple, parsed_turns)) == turns
    assert masked_texts == [text for role, text in turns if role == "assistant"]
    assert formatted.count("###") == formatted.count("</turn>") == len(turns)

    parts = tuples(
        chat.render_conversations(
            chat.aggregate_message_events(events, turns_per_part=500)
        ),
        "part",
        "formatted",
    )
    assert len(parts) == 7
    assert "".join(text for _, text in parts) == formatted


def test_report_concatenates_parts_with_null_turns_last(spark):
    turns = [
        (0, "user", "a"),
        (1, "assistant", "é\\"),
        (9, "user", ""),
        (None, "assistant", "z"),
    ]
    transcript = "".join(f"{role}\n{text}\n" for _, role, text in turns)
    digests = [
        hashlib.sha256(text.encode()).hexdigest() for text in (transcript, "é\\z")
    ]
    report = queries.chat_report(
        make_completed_conversation_df(spark, turns), turns_per_part=2
    )
    assert tuples(report) == [(None, 4, digests[0], 3, digests[1], 87)]


def test_empty_log_returns_empty_report_without_python_udfs(spark):
    report = queries.chat_report(make_events_df(spark, []))
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(report))
    assert report.isEmpty()
