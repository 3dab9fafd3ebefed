"""Tests for perspective rotation against a turn-by-turn reference renderer. All conversations are synthetic."""

import re
from collections import defaultdict

from cupel.llm.chat import ChatTemplate, render_perspectives
from cupel.llm.jobs import chat_perspectives
from tests.llm.corpus import generate_text, read_table_rows, with_colliding_columns
from tests.support import row_multiset, executed_plan, create_df

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def reference_speaker_views(turns):
    """Return the rendered text and the loss span contents for each conversation and speaker."""
    conversations = defaultdict(list)
    for conv_id, _, role, text in sorted(turns, key=lambda turn: turn[1]):
        conversations[conv_id].append((role, text))
    views = {}
    for conv_id, messages in conversations.items():
        for speaker in {role for role, _ in messages} - {"system"}:
            headers = {role: f"user name={role}" for role, _ in messages} | {
                "system": "system",
                speaker: "assistant",
            }
            text = "".join(
                f"<|im_start|>{headers[role]}\n{content}<|im_end|>\n"
                for role, content in messages
            )
            views[conv_id, speaker] = text, [
                f"{content}<|im_end|>" for role, content in messages if role == speaker
            ]
    return views


def reassemble_views(rows):
    views = {}
    for row in sorted(rows, key=lambda row: row.part):
        text, loss_texts = views.get((row.conv_id, row.speaker), ("", []))
        views[row.conv_id, row.speaker] = text + row.text, loss_texts + [
            row.text[start:end] for start, end in row.loss_spans
        ]
    return views


def test_each_speaker_is_rendered_as_assistant_once(spark):
    turns = [
        (1, 2, "Bo", "Hé 😀"),
        (1, 0, "system", "Be kind"),
        (1, 1, "Al", "Hi"),
        (1, 3, "Cy", "]"),
        (1, 4, "Al", ""),
    ]
    views_df = render_perspectives(
        create_df(spark, turns, TURN_SCHEMA),
        ChatTemplate("S[", "A[", "U:", "[", "]", " "),
    )
    assert row_multiset(
        views_df.select("speaker", "text", "loss_spans")
    ) == row_multiset(
        [
            ("Al", "S[Be kind] A[Hi] U:Bo[Hé 😀] U:Cy[]] A[] ", ((13, 16), (38, 39))),
            ("Bo", "S[Be kind] U:Al[Hi] A[Hé 😀] U:Cy[]] U:Al[] ", ((22, 27),)),
            ("Cy", "S[Be kind] U:Al[Hi] U:Bo[Hé 😀] A[]] U:Al[] ", ((33, 35),)),
        ]
    )


def test_job_renders_all_views_with_one_shuffle_and_no_python_udfs(spark, medium_data):
    views_df = chat_perspectives(spark, medium_data)
    turns = read_table_rows(
        medium_data, "conversations", "conv_id", "turn", "role", "text"
    )
    assert reassemble_views(views_df.collect()) == reference_speaker_views(turns)
    plan = executed_plan(views_df)
    assert plan.count("Exchange hashpartitioning") == 1 and not re.search(
        "Python|Arrow|Pandas", plan
    )


def test_renders_edge_case_turns(spark):
    turns = [
        (None, 1, "a b\n", None),
        (None, None, None, "who?"),
        (2, 0, "system", "alone"),
        *[(3, 0, "x", "again")] * 2,
        (3, 0, "x", "a tie"),
    ]
    template = ChatTemplate("S[", "A[", "U:", "[", "]", "")
    turns_df = with_colliding_columns(
        create_df(spark, [*turns, (None, 2, "z", "")], TURN_SCHEMA)
    )
    assert row_multiset(
        render_perspectives(turns_df, template).select("conv_id", "speaker", "text")
    ) == row_multiset(
        [
            (None, "a b\n", "U:unknown[who?]A[]U:z[]"),
            (None, "z", "U:unknown[who?]U:a_b_[]A[]"),
            (2, None, "S[alone]"),
            (3, "x", "A[a tie]A[again]A[again]"),
        ]
    )
    assert render_perspectives(create_df(spark, [], TURN_SCHEMA)).collect() == []


def test_large_conversation_is_split_into_parts_losslessly(spark, any_size):
    turns = [
        (None, turn, f"speaker{turn % 3}", generate_text(turn, 5))
        for turn in range(300)
    ]
    turns += [(None, 300, "late", generate_text("long", 3000)), (2, 0, "solo", "Hello")]
    rows = render_perspectives(
        create_df(spark, turns, TURN_SCHEMA), part_chars=5000
    ).collect()
    assert reassemble_views(rows) == reference_speaker_views(turns)
    assert max(row.n_turns for row in rows) <= 20
