"""Near-duplicate documents against exact Jaccard similarities of all pairs."""

import random
import re

import pytest

from regstack.llm import compare, near_documents


def _set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _brute(documents):
    documents = [(i, _set(t)) for i, t in documents]
    component = {i: i for i, _ in documents if i is not None}
    links = [
        (i, j)
        for n, (i, a) in enumerate(documents)
        for j, b in documents[:n]
        if None not in (i, j) and a and b and 100 * len(a & b) >= 75 * len(a | b)
    ]
    changed = True
    while changed:
        changed = False
        for i, j in links:
            if component[i] != component[j]:
                component[i] = component[j] = min(component[i], component[j])
                changed = True
    return sorted(((i, len(s), component.get(i), i is None or component[i] == i) for i, s in documents), key=str)


def _documents():
    """A large group of edited copies, chains of edits, a passage in many documents, and odd rows."""
    random.seed(8)
    word = [f"w{i}" for i in range(3000)]
    base = random.choices(word, k=150)
    documents = []

    def edited(text, n):
        text = list(text)
        for _ in range(n):
            text[random.randrange(len(text))] = random.choice(word)
        return text

    for _ in range(120):
        documents.append(edited(base, random.randrange(8)))
    step = random.choices(word, k=90)
    for _ in range(12):
        step = edited(step, 2)
        documents.append(step)
    passage = random.choices(word, k=60)
    documents += [random.choices(word, k=40) + passage + random.choices(word, k=40) for _ in range(80)]
    documents += [random.choices(word, k=random.randrange(1, 30)) for _ in range(60)]
    texts = [" ".join(d) for d in documents]
    texts += [texts[3], texts[3].upper(), texts[-1], None, "", " \n", "Two words", "two  words", "w1 " * 20_000]
    rows = list(enumerate(texts, 10))
    random.shuffle(rows)
    return [*rows, (10, texts[0]), (11, texts[200]), (None, texts[0]), (None, None)]


@pytest.mark.parametrize("block", [None, 15])
def test_same_components_as_all_pairs(spark, monkeypatch, block):
    if block:
        monkeypatch.setattr(near_documents, "BLOCK_SKETCHES", block)
        monkeypatch.setattr(near_documents, "BLOCK_SHINGLES", 150 * block)
    documents = _documents()
    rows = spark.createDataFrame([(i, t, 1) for i, t in documents], "doc_id bigint, text string, component int")
    found = near_documents.near_duplicates(rows)
    assert sorted((tuple(r) for r in found.collect()), key=str) == _brute(documents)


def test_one_of_each_group_is_left(spark):
    text = "one two three four five six seven"
    rows = spark.createDataFrame([(5, text, "a"), (3, text, "b"), (9, "other", None), (None, text, "c")], "doc_id bigint, text string, kept string")
    left = near_documents.drop_near_duplicates(rows)
    assert left.columns == rows.columns
    assert sorted(r.kept or "" for r in left.collect()) == ["", "b", "c"]
    assert near_documents.drop_near_duplicates(rows.limit(0)).count() == 0


def test_groups_with_the_same_members_count_once(spark):
    rows = spark.createDataFrame([(1, 5), (1, 6), (2, 5), (2, 6), (3, 5), (4, 5), (4, 7)], "group bigint, id bigint")
    assert sorted(map(tuple, compare.distinct_groups(rows).collect())) == [(1, 5), (1, 6), (4, 5), (4, 7)]
