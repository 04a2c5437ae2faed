"""Trailing-window openings and closures per city, on hand-built rows with edge cases."""

from __future__ import annotations

from pyspark.sql import types as T

from regstack.operators import profiles, silver
from tests.builders import establishments

REF = "2024-03"


def est(city, opened, status, status_date, ref=REF, uf="SP"):
    return {
        "codigo_municipio": city,
        "data_inicio_atividade_string": opened,
        "codigo_situacao_cadastral": status,
        "data_situacao_cadastral_string": status_date,
        "uf": uf,
        "reference": ref,
    }


def test_openings_vs_closures_by_city(spark):
    rows = [
        est("0001", "20230401", "02", None),  # first day of the twelve-month window: counted
        est("0001", "20230331", "02", None),  # one day before the window: not counted
        est("0001", "20240331", "08", "20240331"),  # last day of the snapshot month: opened and closed
        est("0001", "20240401", "08", "20230401"),  # opened after the snapshot; closure on the first day
        est("0001", "2023-05-01", "08", "20230315"),  # malformed opening date, closure before the window
        est("0001", None, "8", "20231010"),  # status '8' is not '08'
        est("0001", "20231301", "08", None),  # impossible date and no status date
        est("0002", "20240115", "02", None),
        est("0002", "20240115", "02", None),  # repeated row counts twice
        est(None, "20231111", "08", "20231111"),  # NULL city forms its own group
        est("0003", "20240101", "02", None, uf="12"),  # numeric state: removed by the state filter
        est("0001", "20230401", "08", "20230401", ref="2024-04"),  # next snapshot: window starts 2023-05
    ]
    cities = spark.createDataFrame(
        [("0001", "ALFA"), ("0001", "ALFA B"), ("0002", "BETA")],
        T.StructType([T.StructField("codigo_municipio", T.StringType()), T.StructField("descricao_municipio", T.StringType())]),
    )
    e = silver.silver_establishments(establishments(spark, rows))
    got = {(r.reference, r.codigo_municipio): tuple(r[2:]) for r in profiles.openings_vs_closures_by_city(e, cities).collect()}
    assert got == {
        (REF, "0001"): ("ALFA", 2, 2, 0),
        (REF, "0002"): ("BETA", 2, 0, 2),
        (REF, None): (None, 1, 1, 0),
        ("2024-04", "0001"): ("ALFA", 0, 0, 0),
    }


def test_window_length_is_a_parameter(spark):
    rows = [est("0001", "20240201", "08", "20240115"), est("0001", "20240131", "02", None)]
    e = silver.silver_establishments(establishments(spark, rows))
    cities = spark.createDataFrame([("0001", "ALFA")], "codigo_municipio string, descricao_municipio string")
    got = [tuple(r) for r in profiles.openings_vs_closures_by_city(e, cities, months=3).collect()]
    assert got == [(REF, "0001", "ALFA", 2, 1, 1)]
    got = [tuple(r) for r in profiles.openings_vs_closures_by_city(e, cities, months=2).collect()]
    assert got == [(REF, "0001", "ALFA", 1, 0, 1)]
    got = [tuple(r) for r in profiles.openings_vs_closures_by_city(e, cities, months=1).collect()]
    assert got == [(REF, "0001", "ALFA", 0, 0, 0)]


def test_hot_city_is_counted_whole(spark):
    """One city holding most rows, with identical and differing copies, alongside two small ones."""
    hot = [est("0009", "20240110", "08", "20240220") for _ in range(300)]
    hot += [est("0009", f"202306{d:02d}", "02", None) for d in range(1, 29)]
    rows = hot + [est("0001", "20240110", "02", None), est("0002", None, "08", "20240301")]
    e = silver.silver_establishments(establishments(spark, rows))
    cities = spark.createDataFrame([("0009", "GAMA")], "codigo_municipio string, descricao_municipio string")
    got = {r.codigo_municipio: tuple(r[3:]) for r in profiles.openings_vs_closures_by_city(e, cities).collect()}
    assert got == {"0009": (328, 300, 28), "0001": (1, 0, 1), "0002": (0, 1, -1)}
