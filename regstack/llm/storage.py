"""Intermediate results that leave no shuffle files behind."""

from __future__ import annotations

from pyspark.sql import DataFrame

from regstack.sources.tables import checkpoint_dir

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(rows: DataFrame) -> DataFrame:
    """The rows from a checkpoint in the shared folder, without the shuffle files that it took to make them.

    Spark removes those files only once the driver has collected the plan as
    garbage, which can be long after the job, so big ones of several steps pile up.
    """
    spark = rows.sparkSession
    checkpoint_dir(spark)
    before = spark.conf.get(CLEANUP)
    spark.conf.set(CLEANUP, "true")
    try:
        return rows.select("*").checkpoint()  # a plan heeds the setting as it is when the plan is made
    finally:
        spark.conf.set(CLEANUP, before)
