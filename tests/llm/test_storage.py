"""Stored results hold all rows and leave the session's settings as they were."""

from pyspark.sql import functions as F

from regstack.llm.storage import CLEANUP, stored


def test_stored_rows_can_be_read_again_and_again(spark):
    before = spark.conf.get(CLEANUP)
    counted = spark.range(1000).groupBy((F.col("id") % 7).alias("key")).count()
    kept = stored(counted)
    assert spark.conf.get(CLEANUP) == before
    for _ in range(2):
        assert sorted(kept.collect()) == sorted(counted.collect())
    assert stored(counted.limit(0)).count() == 0
