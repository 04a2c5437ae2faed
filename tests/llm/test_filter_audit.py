"""Filter interactions against running the filters one after the other in every order."""

import random
import re
from itertools import permutations

from regstack.llm import filter_audit


def _failed(text, seen):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        f
        for f, bad in {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": text in seen,
        }.items()
        if bad
    }


def _expected(documents, labels):
    seen, found = set(), []
    for i, text, part in sorted(documents, key=lambda d: (d[0] is None, d[0])):
        found.append((part or "", i, _failed(text or "", seen)))
        seen.add(text or "")
    rows = {}
    for part in {p for p, *_ in found}:
        own = [(i, failed) for p, i, failed in found if p == part]
        removed_by = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, 1):
                gone = [(i, failed) for i, failed in left if f in failed]
                left = [(i, failed) for i, failed in left if f not in failed]
                removed_by[f] += len(gone)
                rows[part, "".join(order), step] = [
                    len(left), len(gone), sum(f in failed for _, failed in own) - len(gone),
                    sum(failed == {f} for _, failed in own),
                    *(sum(any(label[0] == i and label[kind] == 1 for label in labels) for i, _ in gone) for kind in (1, 2)),
                ]
        for (p, order, step), figures in rows.items():
            if p == part:
                figures.append(removed_by[order[step - 1]])
    return rows


def _documents():
    made = random.Random(8)
    rows = []
    for i in made.sample(range(10_000), 160):
        kinds = made.choice([3, 60, 400])
        words = [made.choice(["w", "W", "é", "x\xa0y"]) + str(made.randrange(kinds)) for _ in range(made.choice([5, 199, 200, 260]))]
        text = made.choice([" ", "\n", "\x1f"]).join(words) + made.choice(["", "", " #", "|"])
        rows.append((i, made.choice([text, text.lower(), "same text", None, ""]), made.choice(["en", "de", "", None])))
    return rows


def test_every_order_and_step(spark):
    documents = _documents()
    made = random.Random(1)
    labels = [(i, made.choice([0, 1, None]), made.choice([0, 1])) for i, *_ in documents if made.random() < 0.6]
    labels += [labels[0], (labels[0][0], 1, 1), (None, 1, 1), (-5, 1, 1)]
    found = filter_audit.audit(
        spark.createDataFrame([(*d, 0, "x") for d in documents], "doc_id bigint, text string, lang string, A int, part string"),
        spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int"),
    ).collect()
    expected = _expected(documents, labels)
    assert len(found) == len(expected) == 3 * 120 * 5
    for part, order, step, *figures in found:
        assert figures == expected[part, order, step], (part, order, step)


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string, lang string")
    assert filter_audit.audit(empty, spark.createDataFrame([], "doc_id bigint, quality int, toxic int")).count() == 0
