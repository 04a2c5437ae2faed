"""Every column of the silver establishments and of the raw-column profile, against values written out by hand."""

from __future__ import annotations

from datetime import date

import pytest

from regstack import schemas
from regstack.operators import audits, silver


def bronze(spark, rows: list[dict]):
    """Bronze rows where field i holds `value i` unless given otherwise."""
    made = [[row.get(i, f"value {i}") for i in range(30)] + [row["reference"], row.get("file_num", "0")] for row in rows]
    return spark.createDataFrame(made, schemas.ESTABLISHMENTS_BRONZE)


def test_all_silver_columns(spark):
    rows = [{6: "20240229", 10: "11090101", 19: "sp", 29: "20240230", "reference": "2024-05", "file_num": "7"}]
    row = silver.silver_establishments(bronze(spark, rows)).first()
    assert row.asDict() == {
        "cnpj_basico": "value 0",
        "cnpj_ordem": "value 1",
        "cnpj_dv": "value 2",
        "identificador_matriz_filial": "value 3",
        "nome_fantasia": "value 4",
        "codigo_situacao_cadastral": "value 5",
        "motivo_situacao_cadastral": "value 7",
        "nome_cidade_exterior": "value 8",
        "codigo_pais": "value 9",
        "codigo_cnae_primario": "value 11",
        "codigo_cnae_secundario": "value 12",
        "tipo_logradouro": "value 13",
        "logradouro": "value 14",
        "numero": "value 15",
        "complemento": "value 16",
        "bairro": "value 17",
        "cep": "value 18",
        "uf": "sp",
        "codigo_municipio": "value 20",
        "ddd_telefone1": "value 21",
        "telefone1": "value 22",
        "ddd_telefone2": "value 23",
        "telefone2": "value 24",
        "ddd_fax": "value 25",
        "fax": "value 26",
        "email": "value 27",
        "situacao_especial": "value 28",
        "data_situacao_especial_string": "20240230",
        "reference": "2024-05",
        "file_num": "7",
        "data_situacao_cadastral": date(2024, 2, 29),
        "data_inicio_atividade": date(1109, 1, 1),
        "data_situacao_especial": None,
    }


def test_profile_of_raw_columns(spark):
    rows = [{4: name, 8: None, "reference": "2024-05"} for name in ("Padaria", "padaria", "Padaria", "Pão ", "", None)]
    rows.append({4: "x", "reference": "2024-06"})
    columns = ["Prop_4", "Prop_8", "Prop_11"]
    found = audits.profile_columns(bronze(spark, rows), columns).select(
        "reference", "column", "rows", "nulls", "empties", "distinct_values", "max_length"
    )
    assert sorted(map(tuple, found.collect())) == [
        ("2024-05", "Prop_11", 6, 0, 0, 1, 8),
        ("2024-05", "Prop_4", 6, 1, 1, 4, 7),
        ("2024-05", "Prop_8", 6, 6, 0, 0, None),
        ("2024-06", "Prop_11", 1, 0, 0, 1, 8),
        ("2024-06", "Prop_4", 1, 0, 0, 1, 1),
        ("2024-06", "Prop_8", 1, 0, 0, 1, 7),
    ]


@pytest.mark.parametrize(("year", "expected"), [(1109, ["a"]), (2020, ["b", "b"]), (2021, [])])
def test_rows_in_year(spark, year, expected):
    days = {"a": "11091231", "b": "20200101", "c": "20191231", "d": None, "e": "20200230"}
    rows = [{0: root, 10: days[root], 19: "SP", "reference": "2024-05"} for root in "abbcde"]
    found = audits.rows_in_year(silver.silver_establishments(bronze(spark, rows)), year)
    assert sorted(r.cnpj_basico for r in found.collect()) == expected
