"""Tests for template-agnostic span detection. All conversations are synthetic."""

import hashlib
import re

import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfcast.llm import jobs
from shelfcast.llm.chat import format_chats, render_examples
from shelfcast.llm.chat_template import (
    Turn,
    escape,
    parse_turns,
    render_turns,
    unescape,
)
from shelfcast.llm.digests import chat_digests
from tests.llm.corpora import LONG_TEXT, with_conflicting_columns
from tests.support import make_df, collect_tuples

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
EDGE_CASE_TEXT = st.lists(
    st.sampled_from([*"#\\:\n 01é", "### ", "</turn>", "</turn", ">"])
).map("".join)
CONVERSATION = [
    Turn("user", "2+2?"),
    Turn("assistant", "<think>add</think>4"),
    Turn("user", "3+3?"),
    Turn("assistant", "<think>again</think>6"),
]


def loss_span_texts(example):
    return [
        example.text[span.text_start : span.text_end]
        for span in example.spans
        if span.loss
    ]


def conversation_digest(turns):
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    transcript_hash, loss_hash = (
        hashlib.sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
    )
    return (
        len(turns),
        transcript_hash,
        len(loss_text),
        loss_hash,
        len(render_turns(turns)),
    )


@given(
    st.lists(st.builds(Turn, EDGE_CASE_TEXT, EDGE_CASE_TEXT), min_size=1, max_size=4)
)
def test_arbitrary_turns_round_trip_with_exact_spans(turns):
    (example,) = render_examples(turns, render_turns, {turn.role for turn in turns})
    assert parse_turns(example.text) == turns and not example.rewritten
    assert [unescape(text) for text in loss_span_texts(example)] == [
        turn.text for turn in turns
    ]
    for turn, span in zip(turns, example.spans):
        assert example.text[span.start : span.end] == render_turns([turn])
        assert not re.search("###|</turn>", escape(turn.text))


def test_rejects_text_outside_a_turn():
    with pytest.raises(ValueError, match="character 0"):
        parse_turns("stray" + render_turns(CONVERSATION))


def test_bos_eos_tokens_and_transformed_text_do_not_count_as_rewrites():
    def template(turns):
        return (
            "<s>" + "".join(f"<{role}>{text.upper()}" for role, text in turns) + "</s>"
        )

    (example,) = render_examples(CONVERSATION, template, ["assistant"])
    assert loss_span_texts(example) == ["<THINK>ADD</THINK>4", "<THINK>AGAIN</THINK>6"]
    assert (
        "".join(example.text[span.start : span.end] for span in example.spans)
        == example.text
    )


def test_detects_stripped_reasoning_and_includes_each_answer_in_loss_once():
    def template(turns):
        history = [
            Turn(role, re.sub("<think>.*</think>", "", text))
            for role, text in turns[:-1]
        ]
        return render_turns([*history, turns[-1]])

    first, second = render_examples(CONVERSATION, template, ["assistant"])
    assert (first.rewritten, second.rewritten, second.first_turn) == (True, False, 2)
    assert (first.text, second.text) == (
        template(CONVERSATION[:2]),
        template(CONVERSATION),
    )
    assert loss_span_texts(first) + loss_span_texts(second) == [
        CONVERSATION[1].text,
        CONVERSATION[3].text,
    ]
    for turn, span in zip(CONVERSATION[2:], second.spans):
        assert second.text[span.start : span.end] == render_turns([turn])


def test_handles_edge_case_rows_and_splits_long_conversations(spark):
    rows = [(1, None, "user", "last"), (1, 7, None, "b"), (1, 7, "assistant", None)]
    rows += [(1, -2, "assistant", "🙂")] * 2 + [(None, 0, "assistant", LONG_TEXT)]
    rows += [(2, n // 2, "assistant", f"{n:03}") for n in reversed(range(100))]
    examples_df = format_chats(
        with_conflicting_columns(make_df(spark, TURN_SCHEMA, rows)), max_turns=30
    )
    assert collect_tuples(examples_df.where("conv_id = 2"), "first_turn") == [
        (0,),
        (30,),
        (60,),
        (90,),
    ]
    assert collect_tuples(chat_digests(examples_df)) == [
        (None, *conversation_digest([("assistant", LONG_TEXT)])),
        (
            1,
            *conversation_digest(
                [("assistant", "🙂")] * 2
                + [("", "b"), ("assistant", ""), ("user", "last")]
            ),
        ),
        (2, *conversation_digest([("assistant", f"{n:03}") for n in range(100)])),
    ]
    assert chat_digests(format_chats(make_df(spark, TURN_SCHEMA, []))).isEmpty()


def test_chat_examples_job_round_trips_sample_data(spark, data):
    turns_pdf = pd.read_parquet(f"{data}/conversations.parquet").sort_values("turn")
    expected = [
        (conv_id, *conversation_digest(list(zip(group.role, group.text))))
        for conv_id, group in turns_pdf.groupby("conv_id")
    ]
    assert collect_tuples(chat_digests(jobs.chat_examples(spark, data))) == expected
