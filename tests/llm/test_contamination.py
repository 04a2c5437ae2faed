"""Benchmark passages against a search for every window at every place."""

import random

from regstack.llm import contamination as c

LETTERS = "a b c d".split()


def _brute(text, items):
    words = c.split_words((text or "").encode())
    hit, found = set(), set()
    for item, content in items:
        own = c.split_words((content or "").encode())
        length = min(10, len(own))
        for begin in range(len(own) - length + 1 if own else 0):
            for at in range(len(words) - length + 1):
                if words[at : at + length] == own[begin : begin + length]:
                    hit.update(range(at, at + length))
                    found.add("" if item is None else str(item))
    return len(words), hit, sorted(found)


def _check(spark, documents, items):
    found = c.contamination(
        spark.createDataFrame([(i, t, "x") for i, t in documents], "doc_id bigint, text string, n_words string"),
        spark.createDataFrame(items, "item_id bigint, text string"),
    ).collect()
    assert sorted(r.doc_id for r in found) == sorted(i for i, _ in documents)
    texts = dict(documents)
    for row in found:
        covered = {w for span in row.hit for w in range(span.start, span.end)}
        assert (row.n_words, covered, row.items) == _brute(texts[row.doc_id], items), row.doc_id


def _texts():
    random.seed(5)
    items = [(n, " ".join(random.choices(LETTERS, k=random.choice([1, 4, 9, 10, 11, 25])))) for n in range(25)]
    items = [(n, t) for n, t in items if len(t) > 5] + [(90, None), (91, "..."), (3, "b b b b b b b b b b b"), (None, "q r s")]
    documents = [(n, " ".join(random.choices(LETTERS, k=random.randrange(60)))) for n in range(60)]
    documents += [(100, "x " + items[0][1].upper().replace(" ", "; ") + " y"), (101, None), (102, ""), (103, "b " * 5000), (104, "q-r_s")]
    return documents, items


def test_every_window_is_found(spark):
    _check(spark, *_texts())


def test_large_benchmarks_are_searched_in_parts(spark, monkeypatch):
    monkeypatch.setattr(c, "PATTERNS_AT_ONCE", 30)
    _check(spark, *_texts())


def test_clean_documents_stay_unchanged(spark):
    documents = spark.createDataFrame(
        [(1, "a b c d e f g h i j k", "u"), (2, "clean text", "v"), (3, None, None), (2, "clean text", "v")],
        "doc_id bigint, text string, _passages string",
    )
    benchmark = spark.createDataFrame([(1, "b c d e f g h i j k")], "item_id bigint, text string")
    kept = c.drop_contaminated(documents, benchmark)
    assert kept.columns == documents.columns
    assert sorted(map(tuple, kept.collect()), key=str) == [(2, "clean text", "v"), (2, "clean text", "v"), (3, None, None)]
    assert c.drop_contaminated(documents, benchmark.limit(0)).count() == 4
    assert c.drop_contaminated(documents.limit(0), benchmark).count() == 0
