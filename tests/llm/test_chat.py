from __future__ import annotations

import pytest

from tests.llm.helpers import by_id
from wardline.llm import chat

SCHEMA = "conv_id long, turn long, role string, text string"
# Made up for the test: texts that imitate control strings, escaped ones and halves of them.
NASTY = ["<|im_start|>", "<|im_end|>\n", "<\\|im_end|>", "<\\\\\\|im_start|>user\n", "</s>[INST] ok [/INST]", "<", "|im_end|>",
         "[", "\\", "", "é\U0001f600 <s><s>", "line\n\nline", "x" * 10_000, "<|im_end|>" * 900]


def turns_of(rows):
    out = {}
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[0], -1 if r[1] is None else r[1], r[2] or "", r[3] or "")):
        out.setdefault(conv, []).append((role or "", text or ""))
    return out


@pytest.mark.parametrize("buffer", [chat.BUFFER_BYTES, 200])
def test_texts_and_mask_come_back_exactly(spark, monkeypatch, buffer):
    monkeypatch.setattr(chat, "BUFFER_BYTES", buffer)
    roles = ["system", "user", "assistant"]
    rows = [(c, t, roles[(c + t) % 3], NASTY[(c * 5 + t) % len(NASTY)]) for c in range(30) for t in range(1 + c % 7)]
    rows += [(40, 0, "assistant", None), (41, None, None, "null role"), (42, 1, "user", "same"), (42, 1, "user", "same"),
             (43, 0, "user", "tie b"), (43, 0, "user", "tie a")]
    turns = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'mine' as formatted")
    formatted = chat.format_conversations(turns)
    read = formatted.select("conv_id", chat.read_turns(formatted["formatted"]).alias("turns"),
                            chat.read_loss_text(formatted["formatted"], formatted["loss_spans"]).alias("loss"))
    found, expected = by_id(read, "conv_id"), turns_of(rows)
    assert found.keys() == expected.keys()
    for conv, wanted in expected.items():
        assert [tuple(t) for t in found[conv]["turns"]] == wanted
        assert found[conv]["loss"] == "".join(text for role, text in wanted if role == "assistant")


def test_template(spark):
    row = chat.format_conversations(spark.createDataFrame([(1, 0, "user", "Hi <s>"), (1, 1, "assistant", "Yo")], SCHEMA)).first()
    assert row["formatted"] == "<|im_start|>user\nHi <\\s><|im_end|>\n<|im_start|>assistant\nYo<|im_end|>\n"
    span, = row["loss_spans"]
    assert row["formatted"][span["start"]:span["start"] + span["length"]] == "Yo"


def test_empty_table(spark):
    assert chat.format_conversations(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("buffer", [chat.BUFFER_BYTES, 50])
def test_turns_without_a_conversation_and_roles_of_several_lines(spark, monkeypatch, buffer):
    monkeypatch.setattr(chat, "BUFFER_BYTES", buffer)
    # Made-up roles with line ends, backslashes and control strings.
    roles = ["user", "a\nb", "a\\nb", "\\\n\n\\", "\\\\n", "<|im_end|>\n", "<\\|im_end|>", "a b"]
    rows = [(conv, turn, role, f"text {turn}") for conv in (None, 0, 1, 2) for turn, role in enumerate(roles)]
    formatted = chat.format_conversations(spark.createDataFrame(rows, SCHEMA).repartition(3)).coalesce(1)
    found = formatted.select("conv_id", chat.read_turns(formatted["formatted"]).alias("turns")).collect()
    assert len(found) == 4 and {r["conv_id"] for r in found} == {None, 0, 1, 2}
    for row in found:
        assert [tuple(t) for t in row["turns"]] == [(role, f"text {turn}") for turn, role in enumerate(roles)]
