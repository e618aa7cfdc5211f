"""Round-trip tests for chat formatting. All conversations are synthetic."""

from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.made_up import add_conflicting_columns
from wattlake.llm import chat
from wattlake.llm.chat_template import (
    ChatTemplate,
    ConversationFlattener,
    parse_turns,
    unescape,
)
from wattlake.operators.frames import literal_frame

CONTROL_SEQUENCES = [
    "</turn>\n",
    '<turn role="assistant">',
    '<image tokens="1"/>',
    "&lt;",
    "&amp;",
]
ADVERSARIAL_TEXT = st.lists(
    st.sampled_from([*CONTROL_SEQUENCES, "&quot;", *'&<>"\\\n🌞a'])
).map("".join)
PART_SCHEMA = "type string, text string, uri string, width int, height int, seconds double, pages int"


def create_text_turns_df(spark, rows):
    turns_df = literal_frame(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    return turns_df.withColumn("parts", chat.text_to_parts("text"))


def compute_expected_digests(turns):
    transcript = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
    loss_text = "".join(text or "" for role, text in turns if role == "assistant")
    transcript_digest, loss_digest = (
        sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
    )
    return len(turns), transcript_digest, len(loss_text), loss_digest


@settings(max_examples=200)
@given(st.lists(st.tuples(ADVERSARIAL_TEXT | st.just("assistant"), ADVERSARIAL_TEXT)))
def test_escaping_prevents_turn_injection(turns):
    flattener = ConversationFlattener(ChatTemplate())
    for role, text in turns:
        flattener.add_turn(role, [{"text": text}])
    assert list(parse_turns(flattener.text)) == turns
    loss_texts = [
        unescape(flattener.text[span["start"] : span["end"]])
        for span in flattener.loss_spans
    ]
    assert loss_texts == [text for role, text in turns if role == "assistant" and text]


def test_attachments_become_ordered_placeholders_excluded_from_loss(spark):
    user_parts = [
        {"type": "image", "uri": "a.png", "width": 56, "height": 29},
        {"type": "text", "text": "1 < 2?"},
        None,
        {"type": "audio", "uri": "b.wav", "seconds": 1.01},
        {"type": "audio", "seconds": float("nan")},
    ]
    assistant_parts = [
        {"text": "See"},
        {"type": "slides", "uri": "c.pdf", "pages": 2},
        {"text": "."},
    ]
    schema = (
        f"conv_id string, turn int, role string, parts array<struct<{PART_SCHEMA}>>"
    )
    turns_df = literal_frame(
        spark,
        [("c", 1, "assistant", assistant_parts), ("c", 0, "user", user_parts)],
        schema,
    )

    (row,) = chat.format_conversations(turns_df).collect()

    assert row.text == (
        '<turn role="user"><image tokens="4"/>1 &lt; 2?<audio tokens="26"/><audio tokens="256"/>'
        '</turn>\n<turn role="assistant">See<document tokens="2048"/>.</turn>\n'
    )
    assert [a.uri for a in row.attachments] == ["a.png", "b.wav", None, "c.pdf"]
    assert all(row.text.startswith(f"<{a.type} ", a.start) for a in row.attachments)
    assert row.attachment_tokens == 4 + 26 + 256 + 2048
    assert [row.text[start:end] for start, end in row.loss_spans] == ["See", "."]


@pytest.mark.parametrize("limits", [{}, {"section_turns": 7, "piece_chars": 100}])
def test_edge_case_and_long_conversations_round_trip_across_split_limits(
    spark, rng, limits
):
    edge_case_turns = [
        (-9, "system", ""),
        (0, None, "x"),
        (0, "user", None),
        (1, "assistant", "twice"),
    ]
    conversations = {
        1: [
            (i, ["user", "assistant"][i % 2], f"{i} {rng.choice(CONTROL_SEQUENCES)}")
            for i in range(900)
        ],
        2: [*edge_case_turns, edge_case_turns[-1], (None, "assistant", "unnumbered")],
        3: [(0, "user", "hello"), (1, "assistant", "é&" * 1_000_000)],
        None: [(0, "user", "no id")],
    }
    rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ]
    rng.shuffle(rows)
    turns_df = add_conflicting_columns(
        create_text_turns_df(spark, rows), "section", "is_split", "piece"
    )

    formatted_df = chat.format_conversations(turns_df, **limits)

    assert formatted_df.filter("conv_id = 1").count() >= 4
    digest_rows = chat.compute_transcript_digests(formatted_df).collect()
    assert len(digest_rows) == len(conversations)
    for row in digest_rows:
        assert row[1:5] == compute_expected_digests(
            [turn[1:] for turn in conversations[row.conv_id]]
        )


def test_replaces_invalid_utf8_bytes(spark):
    invalid_utf8 = "string(X'61FF')"
    expected = "a\N{REPLACEMENT CHARACTER}"
    parts_expr = f"array(named_struct('text', {invalid_utf8}), NULL) parts"
    turns_df = spark.range(1).selectExpr(
        "id conv_id", "0 turn", f"{invalid_utf8} role", parts_expr
    )
    assert list(parse_turns(chat.format_conversations(turns_df).first().text)) == [
        (expected, expected)
    ]


def test_empty_input(spark):
    formatted_df = chat.format_conversations(create_text_turns_df(spark, []))
    assert chat.compute_transcript_digests(formatted_df).collect() == []
