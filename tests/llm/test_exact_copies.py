"""Exact copies against groups made by a dictionary."""

import hashlib
import random
from collections import defaultdict

import pytest

from regstack.llm import exact_copies


def _rows():
    made = random.Random(5)
    texts = ["", None, "a", "A", "a ", "é", "é", "long " * 50_000, *(str(n) for n in range(40))]
    rows = [(i, made.choice(texts if made.random() < 0.5 else ["hot"])) for i in made.sample(range(-2_000, 2_000), 900)]
    return [*rows, (None, "a"), (None, "only without an id"), rows[0], rows[0]]


@pytest.mark.parametrize("smallest", [False, True])
@pytest.mark.parametrize("partitions", [1, 3, 80])
def test_groups_and_the_row_that_stays(spark, smallest, partitions):
    rows = _rows()
    table = spark.createDataFrame([(i, t, "x", n) for n, (i, t) in enumerate(rows)], "doc_id bigint, text string, run string, digest int")
    found = exact_copies.exact_copies(table.repartition(partitions), smallest, also=["run", "digest"]).collect()
    assert len(found) == len(rows)
    groups = defaultdict(list)
    for i, t in rows:
        groups[t or ""].append(i)
    pick = min if smallest else max
    kept = defaultdict(int)
    for r in found:
        i, text = rows[r.digest]
        ids = groups[text or ""]
        assert (r.doc_id, r.group_size, r.run) == (i, len(ids), "x")
        assert r.keep_id == pick((x for x in ids if x is not None), default=None)
        assert r.text_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
        assert not r.kept or r.doc_id == r.keep_id
        kept[text or ""] += r.kept
    assert set(kept.values()) == {1}


def test_no_documents(spark):
    assert exact_copies.exact_copies(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_the_plan_has_no_python(spark, sf0001):
    found = exact_copies.exact_copies(spark.read.parquet(f"{sf0001}/documents.parquet").repartition(20))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "SortAggregate" in plan
