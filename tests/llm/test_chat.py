"""Formatted conversations read back exactly. All turns here are made up for the test."""

import hashlib
import random
from collections import defaultdict

import pytest

from regstack.llm import chat

PARTS = ["\\", "###", "### ", "</turn>", "</turn>\n", ":", ": ", "\n", "user", "é\U0001f600", "a", "</turn", "##", "\\### Assistant: </turn> ok"]


def test_any_turn_comes_back():
    made = random.Random(1)
    for _ in range(20_000):
        role, text = ("".join(made.choices(PARTS, k=made.randrange(7))) for _ in range(2))
        formatted, begin, end = chat.write_turn(role, text)
        assert chat.read_turn(formatted + "### more") == (role, text, len(formatted))
        assert chat._UNESCAPE["text"].sub(r"\1", formatted[begin:end]) == text
    assert chat.write_turn("user", "C:\\dir ## </b>: fine")[0] == "### user: C:\\dir ## </b>: fine</turn>\n"


def test_broken_text_is_no_turn():
    for text in ("", "### user: a", "### user: a ### b</turn>\n", "user: a</turn>\n", "### user</turn>\n"):
        assert chat.read_turn(text) is None


def test_digests_of_conversations(spark):
    made = random.Random(2)
    rows = [(i % 20, i // 20, made.choice(["user", "assistant"]), "".join(made.choices(PARTS, k=5)), i) for i in range(300)]
    rows += [(99, i, "assistant", "long conversation", i) for i in range(3000)]
    rows += [(50, 0, None, None, 1), (50, None, "assistant", "first", 2), (None, 1, "user", "x", 3), (1, 3, "system", "same turn", 4), rows[5]]
    made.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, formatted int")
    expected = defaultdict(lambda: [0, "", ""])
    for conv, _, role, text in sorted((r[:4] for r in rows), key=lambda r: (str(r[0]), r[1] is not None, r[1], r[2] or "", r[3] or "")):
        one = expected[conv]
        one[0] += 1
        one[1] += f"{role or ''}\n{text or ''}\n"
        one[2] += text if role == "assistant" else ""
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    found = chat.read_conversations(chat.format_turns(table)).collect()
    assert len(found) == len(expected)
    for r in found:
        n, turns, loss = expected[r.conv_id]
        assert (r.n_turns, r.loss_chars, r.loss_sha256) == (n, len(loss), sha(loss))
        assert r.turns_sha256 == sha(turns)
    assert chat.read_conversations(chat.format_turns(table.limit(0))).count() == 0


def test_damage_is_noticed():
    with pytest.raises(ValueError, match="no turn"):
        chat._Conversation(1).feed("### user: a</turn>\nrest", None)
