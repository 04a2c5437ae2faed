"""Packing documents into training sequences of a fixed length.

Documents are cut into pieces no longer than a sequence. Pieces are placed
best fit first, the longest ones before the others. A local search then
exchanges pieces between underfull sequences so that full ones get fuller and
empty ones emptier, until sequences run empty.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regstack.sources.tables import checkpoint_dir

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
#: Pieces packed together in one task. More would save at most one sequence for each task.
PIECES_PER_TASK = 25_000
#: Words whose ids a worker remembers.
REMEMBERED_WORDS = 400_000


class WordIds:
    """Token ids of texts, as little-endian 32-bit numbers, with a memory for repeated words.

    Made for tokenizers that lower the case, drop white space and never join
    letters with anything else: a text's ids are then those of its words in a
    row, and a word of letters can go straight to the vocabulary model, which
    saves most of the work for words never seen before. Raises ValueError for
    a tokenizer that turns out to work otherwise.
    """

    PROBE = "It's  Élan, été.\nTWO words: nº 12, ok."

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.ids: dict[str, bytes] = {}
        self.shown = _ShownLetters(self.tokenizer)
        self.ends = {mark: self._encode(mark) for mark in (",", ".", "")}
        if self.encode([self.PROBE]) != [self._encode(self.PROBE)]:
            raise ValueError(f"{path}: not a lower-casing word tokenizer")

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self.ids) > REMEMBERED_WORDS:
            self.ids.clear()
        split = [text.replace("\n", " ").split(" ") for text in texts]
        for word in set().union(*split).difference(self.ids):
            self.ids[word] = self._encode_word(word)
        return [b"".join(map(self.ids.__getitem__, parts)) for parts in split]

    def _encode(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _encode_word(self, word: str) -> bytes:
        end = word[-1:] if word.endswith((",", ".")) else ""
        letters = word[: len(word) - len(end)]
        low = letters.lower()
        # The lower case of a capital sigma depends on its place in the word.
        if not low.isalpha() or "Σ" in letters or not is_normalized("NFC", letters):
            return self._encode(word)
        shown = low if low.isascii() else low.translate(self.shown)
        return array("I", [token.id for token in self.model.tokenize(shown)]).tobytes() + self.ends[end]


class _ShownLetters(dict):
    """How the vocabulary spells each letter, asked from the tokenizer once."""

    def __init__(self, tokenizer):
        self.spell = tokenizer.pre_tokenizer.pre_tokenize_str

    def __missing__(self, code: int) -> str:
        self[code] = "".join(part for part, _ in self.spell(chr(code)))
        return self[code]


def cut_documents(documents: DataFrame, tokenizer: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of every document: doc_id, piece, start, length and ids_crc32.

    A document is its token ids and END_OF_DOCUMENT; a null or empty text has
    the end alone. Only documents over `length` tokens are cut.
    """
    end = array("I", [END_OF_DOCUMENT]).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordIds(tokenizer)
        for batch in batches:
            for part in range(0, batch.num_rows, 500):
                rows, pieces = batch.slice(part, 500), []
                texts = pc.fill_null(rows["text"], "").to_pylist()
                for row, ids in enumerate(words.encode(texts)):
                    ids += end
                    for piece, at in enumerate(range(0, len(ids), 4 * length)):
                        own = ids[at : at + 4 * length]
                        pieces.append((row, piece, at // 4, len(own) // 4, zlib.crc32(own)))
                row, *columns = np.array(pieces, np.int64).reshape(-1, 5).T
                yield pa.RecordBatch.from_arrays(
                    [
                        rows["doc_id"].take(pa.array(row)),
                        pa.array(columns[0], pa.int32()),
                        *(pa.array(c, pa.int64()) for c in columns[1:]),
                    ],
                    ["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
    return documents.select("doc_id", "text").mapInArrow(run, schema)


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """A bin for each piece: the fullest one with room, longest pieces first."""
    bins = np.empty(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, n = 0, 0  # bit r of rooms is set while a bin has r tokens of room
    for piece in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[piece])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen, n = capacity, n, n + 1
        bins[piece] = chosen
        with_room[room - size].append(chosen)
        rooms |= 1 << (room - size)
    return bins


def improve(lengths: np.ndarray, bins: np.ndarray, capacity: int) -> np.ndarray:
    """Empty underfull bins by local search; every step raises the sum of squared fills.

    The pieces of the emptiest bin move to a fuller bin with room, or are
    exchanged there for one or two pieces that are shorter together. The
    exchange that fills the other bin most is taken. A bin whose pieces
    allow no such step is left alone.
    """
    bins = bins.copy()
    fill = np.bincount(bins, lengths).astype(np.int64)
    least = -(-int(lengths.sum()) // capacity)
    stuck = fill == capacity
    used = int((fill > 0).sum())
    while used > least:
        open_bins = np.flatnonzero(~stuck & (fill > 0))
        if not len(open_bins):
            break
        emptiest = open_bins[np.argmin(fill[open_bins])]
        own = np.flatnonzero(bins == emptiest)
        room = np.where((fill < capacity) & (fill > 0), capacity - fill, 0)
        room[emptiest] = 0
        others = np.flatnonzero(room[bins] > 0)
        moved = False
        for piece in own[np.argsort(-lengths[own])].tolist():
            out = _exchange(piece, lengths, bins, room, others)
            if out is None:
                continue
            into, back = out
            change = int(lengths[piece] - lengths[back].sum())
            bins[piece], bins[back] = into, emptiest
            fill[into] += change
            fill[emptiest] -= change
            used -= fill[emptiest] == 0
            moved = True
            break
        stuck[emptiest] |= not moved
    return np.unique(bins, return_inverse=True)[1]


def _exchange(
    piece: int, lengths: np.ndarray, bins: np.ndarray, room: np.ndarray, others: np.ndarray
) -> tuple[int, np.ndarray] | None:
    """Where `piece` should go, and which pieces come back for it."""
    size = int(lengths[piece])
    fits = np.flatnonzero(room >= size)
    if len(fits):
        return int(fits[np.argmin(room[fits])]), np.zeros(0, np.int64)
    gain = size - lengths[others]
    fine = (gain > 0) & (gain <= room[bins[others]])
    best = (0, None)
    if fine.any():
        chosen = others[fine][np.argmax(gain[fine])]
        best = (int(size - lengths[chosen]), np.array([chosen]))
    # Two for one: a bin's two shortest pieces come back together.
    short = others[np.lexsort((lengths[others], bins[others]))]
    first = np.flatnonzero(np.diff(bins[short], prepend=-1))
    first = first[first + 1 < len(short)]
    first = first[bins[short[first]] == bins[short[first + 1]]]
    gain = size - lengths[short[first]] - lengths[short[first + 1]]
    fine = (gain > best[0]) & (gain <= room[bins[short[first]]])
    if fine.any():
        at = first[fine][np.argmax(gain[fine])]
        best = (1, short[[at, at + 1]])
    return None if best[1] is None else (int(bins[best[1][0]]), best[1])


def pack(pieces: DataFrame, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Each piece with a sequence_id and its offset there; pieces lie in a sequence without gaps.

    Pieces as long as a sequence get one of their own at once. The others are
    dealt to tasks of about PIECES_PER_TASK pieces, each packed for itself.
    """
    checkpoint_dir(pieces.sparkSession)
    pieces = pieces.checkpoint()
    short = pieces.where(F.col("length") < length)
    tasks = max(1, round(short.count() / PIECES_PER_TASK))

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("piece", "ascending"), ("ids_crc32", "ascending")])
        lengths = table["length"].to_numpy()
        bins = improve(lengths, best_fit(lengths, length), length)
        order = np.argsort(bins, kind="stable")
        before = np.cumsum(lengths[order]) - lengths[order]
        first = np.flatnonzero(np.diff(bins[order], prepend=-1))
        offsets = np.empty(len(bins), np.int64)
        offsets[order] = before - np.repeat(before[first], np.diff(np.append(first, len(bins))))
        ids = table["task"].to_numpy() * (1 << 32) + bins
        packed = table.drop_columns(["task"]).append_column("sequence_id", pa.array(ids, pa.int64()))
        return packed.append_column("offset", pa.array(offsets, pa.int64()))

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint"
    # Dealt by place in the checkpointed table, so that repeated rows don't meet in one task.
    task = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(tasks)).alias("task")
    packed = short.select("*", task).groupBy("task").applyInArrow(run, schema)
    full = pieces.where(F.col("length") == length)
    alone = full.select("*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("bigint").alias("offset"))
    return packed.union(alone)


def default_tokenizer() -> str:
    """The lower-casing word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
