"""Packed sequences: every token once, without gaps, in as few sequences as possible."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from regstack.llm import packing

TEXTS = [
    None,
    "",
    "Hello, WORLD! It's 12 o'clock.\n\tΟΔΥΣΣΕΥΣ ΣΑΣ İstanbul e\u0301te\u0301 naïve.,",
    "<|endoftext|> and <|ENDOFTEXT|> a|b  \u00a0x\u2003y ... ,. don't ,",
    "word " * 9000,
    *("one two three " * n for n in range(1, 60)),
]


@pytest.mark.parametrize("per_task", [10, 25_000])
def test_pieces_fill_sequences(spark, monkeypatch, per_task):
    monkeypatch.setattr(packing, "PIECES_PER_TASK", per_task)
    path = packing.default_tokenizer()
    rows = spark.createDataFrame([(i, t, 5) for i, t in enumerate([*TEXTS, TEXTS[7]])], "doc_id bigint, text string, length int")
    found = packing.pack(packing.cut_documents(rows.union(rows.where("doc_id = 8")), path)).collect()
    tokenizer = Tokenizer.from_file(path)
    pieces = defaultdict(list)
    for r in found:
        pieces[r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32))
    for i, text in enumerate([*TEXTS, TEXTS[7]]):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        cut = [ids[at : at + 4096] for at in range(0, len(ids), 4096)]
        expected = [(n, 4096 * n, len(c), zlib.crc32(np.array(c, "<u4").tobytes())) for n, c in enumerate(cut)]
        assert sorted(pieces[i]) == sorted(expected * (2 if i == 8 else 1))
    sequences = defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
    for spans in sequences.values():
        assert [at for at, _ in sorted(spans)] == np.cumsum([0, *(n for _, n in sorted(spans))])[:-1].tolist()
        assert sum(n for _, n in spans) <= 4096
    least = -(-sum(r.length for r in found) // 4096)
    assert len(sequences) <= least + max(1, round(len(found) / per_task))


def test_local_search_empties_sequences():
    """Three full sequences, started from one that best fit would not leave."""
    lengths = np.array([6, 4, 7, 3, 5, 5])
    start = np.array([0, 1, 1, 2, 2, 3])
    assert packing.improve(lengths, start, 10).max() == 2
    random = np.random.default_rng(1)
    lengths = random.integers(1, 100, 2000)
    spread = np.arange(2000)
    better = packing.improve(lengths, spread, 100)
    assert np.bincount(better, lengths).max() <= 100
    assert better.max() + 1 <= 1.02 * lengths.sum() / 100


def test_other_tokenizers_are_refused():
    with pytest.raises(ValueError, match="lower-casing"):
        packing.WordIds(os.path.join(os.path.dirname(packing.default_tokenizer()), "byte_bpe_50k.json"))


def test_nothing_to_pack(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert packing.pack(packing.cut_documents(empty, packing.default_tokenizer())).count() == 0
