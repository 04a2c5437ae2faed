"""Conversations as training text, with a template that can be read back exactly.

A turn reads `### role: text</turn>` and a newline. The marks mean something
only where no backslash stands before them. A text that would be read back
differently, because it holds a mark itself, gets backslashes until a parser
returns exactly what went in.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

OPEN, ROLE_END, CLOSE = "### ", ": ", "</turn>\n"
#: Role whose texts a model learns to write.
LEARNED_ROLE = "assistant"

# What a backslash protects, in roles and in texts.
_MARKS = {"role": r"###|</turn>|:", "text": r"###|</turn>"}
_TOKEN = {field: re.compile(rf"\\(?:\\|{marks})|{marks}") for field, marks in _MARKS.items()}
_ESCAPE = {field: re.compile(rf"\\(?=\\|{marks}|\Z)|{marks}") for field, marks in _MARKS.items()}
_UNESCAPE = {field: re.compile(rf"\\(\\|{marks})") for field, marks in _MARKS.items()}


def _read_field(field: str, text: str, begin: int, mark: str) -> tuple[str, int] | None:
    """The content up to the first unprotected mark, and where that mark begins. Null if another mark comes first."""
    for token in _TOKEN[field].finditer(text, begin):
        if not token[0].startswith("\\"):
            if text.startswith(mark, token.start()):
                return _UNESCAPE[field].sub(r"\1", text[begin : token.start()]), token.start()
            return None
    return None


def read_turn(text: str, begin: int = 0) -> tuple[str, str, int] | None:
    """Role, text and end of the turn that begins there, or None if none does."""
    if not text.startswith(OPEN, begin):
        return None
    role = _read_field("role", text, begin + len(OPEN), ROLE_END)
    content = role and _read_field("text", text, role[1] + len(ROLE_END), CLOSE)
    return (role[0], content[0], content[1] + len(CLOSE)) if content else None


def write_turn(role: str, text: str) -> tuple[str, int, int]:
    """The formatted turn, and where its text begins and ends there.

    The turn is read back at once. Its text, and then its role too, get
    backslashes if the parser does not return exactly these two.
    """
    shown_role, shown = role, text
    for escaped in ("", "text", "role"):
        if escaped == "text":
            shown = _ESCAPE["text"].sub(r"\\\g<0>", text)
        elif escaped == "role":
            shown_role = _ESCAPE["role"].sub(r"\\\g<0>", role)
        formatted = f"{OPEN}{shown_role}{ROLE_END}{shown}{CLOSE}"
        if read_turn(formatted) == (role, text, len(formatted)):
            begin = len(OPEN) + len(shown_role) + len(ROLE_END)
            return formatted, begin, begin + len(shown)
    raise ValueError(f"turn can't be formatted reversibly: role {role!r}")


def format_turns(conversations: DataFrame) -> DataFrame:
    """`conversations` (conv_id, turn, role, text) with formatted, loss_start and loss_end.

    A conversation's formatted turns in the order of `turn`, joined, are its
    training text. The loss span is the text of LEARNED_ROLE turns inside
    `formatted`, in characters, and null for others. Null roles and texts
    count as empty. Other columns are dropped.
    """
    rows = conversations.select("conv_id", "turn", "role", "text")
    kinds = [("formatted", T.StringType()), ("loss_start", T.IntegerType()), ("loss_end", T.IntegerType())]
    schema = T.StructType([*rows.schema.fields, *(T.StructField(*kind) for kind in kinds)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            roles, texts = (pc.fill_null(batch[c], "").to_pylist() for c in ("role", "text"))
            made = [write_turn(role, text) for role, text in zip(roles, texts, strict=True)]
            learned = [role == LEARNED_ROLE for role in roles]
            spans = [pa.array([m[k] if yes else None for m, yes in zip(made, learned, strict=True)], pa.int32()) for k in (1, 2)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([m[0] for m in made], pa.string()), *spans], schema.names)

    return rows.mapInArrow(run, schema)


class _Conversation:
    """Digests of one conversation, fed with its formatted text part by part."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.turns, self.chars, self.loss_chars = conv_id, 0, 0, 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def feed(self, formatted: str, learned: str | None) -> None:
        begin = 0
        while begin < len(formatted):
            turn = read_turn(formatted, begin)
            if turn is None:
                raise ValueError(f"conversation {self.conv_id}: no turn at character {self.chars + begin}")
            role, text, begin = turn
            self.turns += 1
            self.all.update(f"{role}\n{text}\n".encode())
        self.chars += len(formatted)
        if learned is not None:
            text = _UNESCAPE["text"].sub(r"\1", learned)
            self.loss_chars += len(text)
            self.loss.update(text.encode())

    def row(self) -> tuple:
        return self.conv_id, self.turns, self.all.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Per conversation what a reader of the formatted text finds: counts and digests.

    Columns: conv_id, n_turns, turns_sha256 (role, newline, text, newline for
    each turn), loss_chars and loss_sha256 (what is under the loss spans,
    without backslashes), and formatted_chars. Turns with equal numbers are
    read in the order of role and text, and rows without a conv_id form one
    conversation. A conversation streams through one task, since its digests
    follow its order; the task holds one batch of turns at a time.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            done = []
            for conv_id, text, begin, end in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if current is None or current.conv_id != conv_id:
                    if current is not None:
                        done.append(current.row())
                    current = _Conversation(conv_id)
                current.feed(text, None if begin is None else text[begin:end])
            yield _digests(done)
        yield _digests([current.row()] if current is not None else [])

    def _digests(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        columns = zip(*rows, strict=True) if rows else [[] for _ in kinds]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    schema = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "formatted")
    return ordered.select("conv_id", "formatted", "loss_start", "loss_end").mapInArrow(run, schema)
