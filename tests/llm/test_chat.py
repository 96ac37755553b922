"""Tests for chat formatting. All conversation turns are synthetic."""

import hashlib

from hypothesis import given
from hypothesis import strategies as st

from costloom.llm import chat
from costloom.llm.chat_template import (
    CONTROL_TOKENS,
    TextPart,
    TokenRates,
    TranscriptBuilder,
    escape,
    parse_turns,
    unescape,
)
from costloom.operators.frames import with_columns, create_local_dataframe

TURN_COLUMNS = {
    "conv_id": "bigint",
    "turn": "bigint",
    "role": "string",
    "text": "string",
}
PARTS_SCHEMA = "array<struct<type string, text string, uri string, width int, height int, seconds double>>"
control_token_texts = st.lists(
    st.sampled_from([*CONTROL_TOKENS, "\\", "[", "<", "INST]", "/s>", "é\n"])
).map("".join)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@given(control_token_texts)
def test_escapes_control_tokens_reversibly(text):
    assert unescape(escape(text)) == text
    assert not any(token in escape(text) for token in CONTROL_TOKENS)


@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant"]) | control_token_texts,
            st.lists(control_token_texts),
        )
    )
)
def test_parse_turns_recovers_original_turns(turns):
    transcript = TranscriptBuilder(TokenRates())
    for role, texts in turns:
        transcript.add_turn(role, list(map(TextPart, texts)))
    parsed_turns = list(parse_turns("".join(transcript.pieces)))
    assert parsed_turns == [(role, "".join(texts)) for role, texts in turns]


def test_attachments_render_as_placeholders_in_order(spark):
    question = [
        {"type": "text", "text": "😀 [IMAGE] "},
        {"type": "image", "uri": "a.png", "width": 57, "height": 28},
        {"type": "audio", "uri": "b.wav", "seconds": 1.5},
        None,
    ]
    answer = [
        {"text": "See "},
        {"type": "document", "uri": "c.pdf"},
        {"type": "text", "text": "."},
    ]
    messages_df = spark.createDataFrame(
        [(1, 1, "assistant", answer), (1, 0, "user", question), (1, 2, "tool", None)],
        f"conv_id long, turn int, role string, parts {PARTS_SCHEMA}",
    )
    [row] = chat.format_conversations(messages_df).collect()
    assert row.text == (
        r"[INST]😀 [\IMAGE] [IMAGE][AUDIO][/INST][ANSWER]See [DOCUMENT].</s>[ROLE]tool[SAYS][/ROLE]"
    )
    assert [row.text[span.start : span.end] for span in row.loss_spans] == ["See ", "."]
    assert [
        (x.uri, row.text[x.start : x.start + 4], x.tokens) for x in row.attachments
    ] == [
        ("a.png", "[IMA", 3),
        ("b.wav", "[AUD", 38),
        ("c.pdf", "[DOC", 768),
    ]
    assert row.attachment_tokens == 809


def test_long_and_edge_case_conversations_round_trip(spark):
    long_conv_rows = [
        (1, n, ["user", "assistant"][n % 2], f"</s>[INST] {n}") for n in range(-20, 700)
    ]
    edge_case_rows = [
        (2, 0, None, None),
        (2, 1, "assistant", "a"),
        (2, 1, "assistant", "a"),
    ]
    edge_case_rows += [
        (2, 1, "assistant", "b" * 500_000),
        (2, 1, "user", ""),
        (2, None, "assistant", "last"),
    ]
    rows = [*long_conv_rows, *edge_case_rows, (None, 0, "user", "lost")]
    turns_df = with_columns(
        create_local_dataframe(spark, rows[::-1], TURN_COLUMNS),
        parts="1",
        turns="2",
        segment="3",
    )
    formatted_df = chat.format_conversations(
        chat.wrap_text_as_parts(turns_df), segment_chars=1_000
    )
    assert formatted_df.where("conv_id = 1 AND length(text) < 1100").count() > 15
    audits_by_id = {
        row.conv_id: row for row in chat.audit_conversations(formatted_df).collect()
    }
    assert audits_by_id.keys() == {1, 2, None}
    for conv_id, row in audits_by_id.items():
        conv_turns = [
            (role or "", text or "")
            for turn_conv_id, _, role, text in rows
            if turn_conv_id == conv_id
        ]
        loss_text = "".join(text for role, text in conv_turns if role == "assistant")
        assert row.turns_sha256 == sha256(
            "".join(f"{role}\n{text}\n" for role, text in conv_turns)
        )
        assert (row.n_turns, row.loss_chars) == (len(conv_turns), len(loss_text))
        assert row.loss_sha256 == sha256(loss_text)


def test_empty_input_returns_no_rows(spark):
    messages_df = chat.wrap_text_as_parts(
        create_local_dataframe(spark, [], TURN_COLUMNS)
    )
    assert (
        chat.audit_conversations(chat.format_conversations(messages_df)).collect() == []
    )
