"""The quality classifier on held-out documents, and on rows that say nothing."""

import pytest
from pyspark.sql import functions as F

from regstack.llm import jobs, quality


def test_held_out_accuracy(spark, sf01):
    labels = spark.read.parquet(f"{sf01}/labels.parquet").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    found = jobs.document_quality(spark, sf01).where("held_out").join(labels, "doc_id")
    rows = found.groupBy("quality").agg(F.count("*").alias("n"), F.avg("predicted").alias("kept")).collect()
    kept = {r.quality: r.kept for r in rows}
    assert kept[1] > 0.97
    assert kept[0] < 0.1


def test_odd_rows_get_a_score(spark):
    good = [(i, f"plain words about topic {i} and what follows from it", i) for i in range(40)]
    bad = [(i, f"BUY!!! CHEAP {i} $$$ NOW!!! $$$", i) for i in range(40, 80)]
    odd = [(100, None, None), (101, "", 1), (None, "text", 1), (5, "repeated id", 1), (102, "é" * 200_000, 2)]
    rows = spark.createDataFrame([*good, *bad, *odd], "doc_id bigint, text string, label int")
    labels = spark.createDataFrame([(i, int(i < 40)) for i in range(80)] + [(100, 1), (3, 0), (None, 1), (7, None)], "doc_id bigint, quality int")
    scored = quality.fit(rows, labels).score(rows)
    assert scored.columns == ["doc_id", "text", "label", "score"]
    found = scored.collect()
    assert len(found) == 85 and all(0 <= r.score <= 1 for r in found)
    assert min(r.score for r in found[:40]) > max(r.score for r in found[40:80])
    with pytest.raises(ValueError, match="both kinds"):
        quality.fit(rows, labels.where("quality = 1"))
    empty = rows.limit(0)
    assert quality.fit(empty, labels).score(empty).count() == 0


def test_scores_stand_for_the_share_of_good_documents(spark, monkeypatch):
    """Texts that tell nothing score like the labels, also when fewer bad ones are taken than there are."""
    monkeypatch.setattr(quality, "LABELLED_DOCUMENTS", 60)
    rows = spark.createDataFrame([(i, f"the same words about number {i * 7919 % 1000}") for i in range(1000)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 10 > 0)) for i in range(1000)], "doc_id bigint, quality int")
    mean = quality.fit(rows, labels).score(rows).agg(F.avg("score")).first()[0]
    assert abs(mean - 0.9) < 0.05
