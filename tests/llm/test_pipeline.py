"""The cleaning stages one after the other, on made-up documents."""

import random

import corpus_pipeline


def _documents():
    made = random.Random(17)
    sentence = lambda: " ".join("".join(made.choices("abcdefghijklmnop", k=made.randrange(3, 9))) for _ in range(12))
    original = [sentence() for _ in range(20)]
    copies = []
    for _ in range(30):
        copy = list(original)
        for place in made.sample(range(20), 2):
            copy[place] = sentence()
        copies.append("\n".join(copy))
    footer = sentence()
    others = ["\n".join([sentence() for _ in range(6)] + [footer]) for _ in range(40)]
    return ["\n".join(original), *copies, *others, None, ""], footer


def test_no_scraps_of_near_copies_are_left(spark, sf0001):
    texts, footer = _documents()
    rows = [(i, t, "en", "x", len(t or "")) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    names = [name for name, _ in corpus_pipeline.STAGES]
    assert names == ["quality classifier", "line dedup", "near-duplicate documents", "benchmark decontamination", "best-fit packing"]
    for _, stage in corpus_pipeline.STAGES[1:4]:
        docs = stage(spark, docs, sf0001).checkpoint()
    left = {r.doc_id: r.text for r in docs.collect()}
    assert left[0] == texts[0]
    assert not set(left) & set(range(1, 31))
    assert set(range(31, 71)) <= set(left)
    assert sum(footer in (t or "") for t in left.values()) == 1
