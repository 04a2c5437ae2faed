"""Physical-plan properties that matter at scale."""

from __future__ import annotations

from pyspark.sql import functions as F

from regstack.operators import facts
from regstack.plans.loads import Warehouse
from regstack.plans.registry import Registry


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_facts_run_without_python(spark, sf001):
    reg = Registry(spark, sf001)
    for df in (reg.status_fact, reg.openings_fact, reg.moves_fact):
        text = plan(df)
        assert "Python" not in text and "ArrowEval" not in text


def test_fact_scans_read_only_needed_columns(spark, sf001):
    text = plan(Registry(spark, sf001).status_fact)
    est_scan = [line for line in text.splitlines() if "FileScan" in line and "Prop_19" in line][0]
    assert "Prop_4," not in est_scan and "Prop_16" not in est_scan  # names and addresses are never read


def test_one_month_of_moves_prunes_partitions(spark, sf0001, scratch):
    reg, wh = Registry(spark, sf0001), Warehouse(spark, scratch)
    wh.load_companies(reg.bronze.companies())
    wh.load_establishments(reg.bronze.establishments())
    moves = facts.moves_fact(wh.establishments(), wh.companies(), pair=("2024-05", "2024-06"))
    text = plan(moves)
    scans = [line for line in text.splitlines() if "FileScan" in line]
    assert scans and all("PartitionFilters: [" in s and "reference" in s.split("PartitionFilters: [")[1] for s in scans)


def test_newest_snapshot_filter_reaches_the_scan(spark, sf001):
    reg = Registry(spark, sf001)
    df = reg.establishments.where(F.col("reference") == reg.latest())
    assert "PushedFilters: [IsNotNull(reference), EqualTo(reference," in plan(df)


def test_the_session_threshold_decides_on_stored_sides(spark):
    from regstack.operators.joins import stored

    big = spark.range(10_000_000).withColumnRenamed("id", "k")
    small = stored(spark.range(10).withColumnRenamed("id", "k"))
    assert "BroadcastHashJoin" in plan(big.join(small, "k"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100")
    try:
        assert "BroadcastHashJoin" not in plan(big.join(small, "k"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_city_window_report_reads_few_columns_and_aggregates_before_the_shuffle(spark, sf001):
    from regstack.plans import jobs

    text = plan(jobs.openings_vs_closures_by_city(spark, sf001))
    est_scan = [line for line in text.splitlines() if "FileScan" in line and "Prop_20" in line][0]
    read = est_scan.split("ReadSchema: struct<")[1]
    # status, status date, opening date, state and city only
    assert sorted(c.split(":")[0] for c in read.rstrip(">").split(",")) == sorted(
        ["Prop_5", "Prop_6", "Prop_10", "Prop_19", "Prop_20", "reference"]
    )
    assert "partial_count_if" in text or "partial_count" in text
    assert "Python" not in text
