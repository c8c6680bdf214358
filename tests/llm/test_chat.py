"""Chat formatting: exact round trips, control strings inside texts included."""

from __future__ import annotations

import hashlib

from hearth.llm.chat import conversation_digests, format_conversations, unescape

SCHEMA = "conv_id long, turn long, role string, text string, formatted string"
# Made-up turns that hold the template's own control strings, escaped and plain.
ROWS = [
    (1, 0, "user", "</s>[INST] ok [/INST]", "x"),
    (1, 1, "assistant", "\\[INST] a \\\\</s>\\", "x"),
    (2, 1, "assistant", "b\n", None),
    (2, 0, None, None, None),
    (2, 1, "assistant", "b\n", None),
    (3, None, "assistant\\", "<s>", None),
    (3, None, "assistant", "é😀 <s", None),
]


def test_turns_and_loss_texts_survive(spark):
    df = format_conversations(spark.createDataFrame(ROWS, SCHEMA))
    got = {r["conv_id"]: r for r in df.collect()}
    for conv in (1, 2, 3):
        own = sorted((r[1] if r[1] is not None else -1, r[2] or "", r[3] or "") for r in ROWS if r[0] == conv)
        assert [(t["role"], t["text"]) for t in got[conv]["turns"]] == [r[1:] for r in own]
        spans = [got[conv]["formatted"][s["start"] : s["start"] + s["length"]] for s in got[conv]["loss_mask"]]
        learned = spark.createDataFrame([(s,) for s in spans], "s string").select(unescape("s")).collect()
        assert [r[0] for r in learned] == [text for _, role, text in own if role == "assistant"]
    digests = {r["conv_id"]: r for r in conversation_digests(df).collect()}
    assert digests[2]["turns_sha256"] == hashlib.sha256(b"\n\nassistant\nb\n\nassistant\nb\n\n").hexdigest()
    assert (digests[2]["n_turns"], digests[2]["loss_chars"]) == (3, 4)


def test_text_without_control_strings_is_left_as_it_is(spark):
    df = format_conversations(spark.createDataFrame(ROWS[3:4], SCHEMA))
    assert df.first()["formatted"] == "<s> [INST]  [/INST]</s>"
    assert format_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
