"""Words, shingles and components against plain Python."""

import random
import re
import time

import numpy as np
import pyarrow as pa

from regstack.llm import graph, words

TEXTS = ["", None, "One, two  THREE\nfour", "élan Élan", "a", " \t\n", "x" * 3_000_000, "one two three four five six", "Ünder-score_9"]


def _lower(text):
    return "".join(c.lower() if c.isascii() else c for c in text)


def test_words_split_like_their_patterns():
    for member, pattern in (
        (words.NOT_SPACE, r"[^\x20\x09-\x0D]+"),
        (words.ALPHANUMERIC, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"),
    ):
        hashes, bounds = words.hash_words(pa.array(TEXTS), member)
        expected = [re.findall(pattern, _lower(t or "")) for t in TEXTS]
        assert np.diff(bounds).tolist() == [len(e) for e in expected]
        flat = [w for e in expected for w in e]
        by_word = dict(zip(flat, hashes.tolist(), strict=True))
        assert [by_word[w] for w in flat] == hashes.tolist()
        assert len(set(by_word.values())) == len(by_word)


def test_shingles_count_distinct_runs():
    texts = ["a b c d e f", "a b c", "", "r r r r r r r r", "a b c d e", "A B C"]
    sets = words.word_shingles(*words.hash_words(pa.array(texts), words.NOT_SPACE), 5)
    assert [len(s) for s in sets] == [2, 1, 0, 1, 1, 1]
    assert sets[1].tolist() == sets[5].tolist()
    assert set(sets[4].tolist()) < set(sets[0].tolist())


def test_components_reach_the_smallest_id(spark):
    random.seed(3)
    edges = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(501, 700)] + [(7, 7), (None, 3), (3, 9)]
    edges += [(random.randrange(1000, 1400), random.randrange(1000, 1400)) for _ in range(250)]
    random.shuffle(edges)
    expected = {}
    for a, b in edges:
        if a is not None and a != b:
            expected.setdefault(a, a), expected.setdefault(b, b)
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            if a is not None and a != b and expected[a] != expected[b]:
                expected[a] = expected[b] = min(expected[a], expected[b])
                changed = True
    found = graph.components(spark.createDataFrame(edges, "a bigint, b bigint"), "a", "b").collect()
    assert {r.id: r.component for r in found} == expected
    assert len(found) == len(expected)


def test_components_of_no_edges(spark):
    assert graph.components(spark.createDataFrame([], "a bigint, b bigint"), "a", "b").count() == 0


def test_distinct_values_are_sorted():
    values = np.array([7, 1 << 63, 7, 0, 3, 1 << 63], np.uint64)
    assert words.distinct(values).tolist() == [0, 3, 7, 1 << 63]
    assert words.distinct(values[:0]).tolist() == []


def test_many_different_hashes_are_told_apart_quickly():
    """A table of hashes takes some 20 times as long as a sort; the test allows for 5 times."""
    values = words.mix(np.arange(1_000_000, dtype=np.uint64))
    spent = []
    for work in (np.sort, words.distinct):
        begun = time.process_time()
        for _ in range(3):
            work(values)
        spent.append(time.process_time() - begun)
    assert spent[1] < 5 * spent[0]
