"""Reading the monthly dump layout: one globbed scan with snapshot and shard from the path."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from regstack.sources.bronze import Bronze, MissingColumns, add_lineage, scan_shards, scan_snapshot


def test_dump_layout_round_trip(spark, sf0001, scratch):
    b = Bronze(spark, sf0001)
    est = b.establishments()
    for m in ("2024-05", "2024-06"):
        for n in ("0", "1", "2"):
            part = est.where((F.col("reference") == m) & (F.col("file_num") == n)).drop("reference", "file_num")
            part.write.parquet(f"{scratch}/{m}/Estabelecimentos{n}.parquet")
        b.activities().where(F.col("reference") == m).drop("reference").write.parquet(f"{scratch}/{m}/Cnaes.parquet")
    got = scan_shards(spark, scratch, "estabelecimentos_bronze")
    want = est.where(F.col("reference").isin("2024-05", "2024-06") & F.col("file_num").isin("0", "1", "2"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    one = scan_shards(spark, scratch, "estabelecimentos_bronze", months=["2024-06"], shards=["1"])
    assert one.count() == want.where("reference = '2024-06' and file_num = '1'").count()
    lookup = scan_snapshot(spark, scratch, "cnaes_bronze", "2024-05")
    assert lookup.count() == b.activities().where("reference = '2024-05'").count()


def test_narrow_input_is_refused(spark, scratch):
    spark.createDataFrame([("1", "2")], "Prop_0 string, Prop_1 string").write.parquet(f"{scratch}/2024-01/Empresas0.parquet")
    with pytest.raises(MissingColumns):
        scan_shards(spark, scratch, "empresas_bronze")


def test_lineage(spark):
    df = add_lineage(spark.createDataFrame([("x",)], "Prop_0 string"), "2024-01", "3")
    assert df.collect()[0].asDict() == {"Prop_0": "x", "reference": "2024-01", "file_num": "3"}


def test_command_line_runner(spark, sf0001, scratch):
    from regstack.__main__ import available, main

    assert "status_by_snapshot_and_state" in available()
    main(["status_trend", sf0001, f"{scratch}/out"])
    assert spark.read.parquet(f"{scratch}/out").count() == 16


def test_command_line_lists_every_job_with_a_description(capsys):
    from regstack.__main__ import available, main

    main(["--list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == sorted(available())
    assert all(len(line.split(maxsplit=1)) == 2 for line in lines)
