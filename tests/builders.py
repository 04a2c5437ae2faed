"""Small bronze tables built inside tests."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from regstack import schemas


def establishments(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Bronze establishment rows from dicts of business names; unspecified fields get a distinct filler."""
    names = schemas.ESTABLISHMENT_FIELDS
    out = []
    for i, r in enumerate(rows):
        values = [r.get(n, f"{n[:3]}{i}") for n in names]
        out.append((*values, r["reference"], r.get("file_num", "0")))
    return spark.createDataFrame(out, schemas.ESTABLISHMENTS_BRONZE)


def companies(spark: SparkSession, rows: list[dict]) -> DataFrame:
    names = schemas.COMPANY_FIELDS
    out = []
    for i, r in enumerate(rows):
        values = [r.get(n, f"{n[:3]}{i}") for n in names]
        out.append((*values, r["reference"], r.get("file_num", "0")))
    return spark.createDataFrame(out, schemas.COMPANIES_BRONZE)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def files(folder: Path) -> dict[str, int]:
    return {str(p): p.stat().st_mtime_ns for p in folder.rglob("*.parquet") if p.is_file()}


def zipped(records: list[tuple]) -> bytes:
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w") as archive:
        archive.writestr("member.csv", "\n".join(";".join(f'"{v}"' for v in r) for r in records))
    return packed.getvalue()


def _company(root: str) -> dict:
    return {"cnpj_basico": root, "codigo_natureza_juridica": "2062", "codigo_porte_empresa": "01"}


def _establishment(root: str, city: str) -> dict:
    return {
        "cnpj_basico": root, "cnpj_ordem": "0001", "cnpj_dv": "00", "uf": "SP", "codigo_municipio": city,
        "codigo_situacao_cadastral": "02", "codigo_cnae_primario": "4711301", "data_inicio_atividade": "20200101",
    }


def small_registry(spark: SparkSession, root: str) -> str:
    """Made-up companies: 2 in May, 3 in June (bronze); June once more with 4 and July with 5 as landed archives."""
    counts = {"2024-05": 2, "2024-06": 3}
    est = [_establishment(str(i), f"{m[-1]}") | {"reference": m} for m, n in counts.items() for i in range(n)]
    emp = [_company(str(i)) | {"reference": m} for m, n in counts.items() for i in range(n)]
    establishments(spark, est).write.parquet(f"{root}/estabelecimentos_bronze.parquet")
    companies(spark, emp).write.parquet(f"{root}/empresas_bronze.parquet")
    for table in schemas.LOOKUPS:
        spark.createDataFrame([("1", "x", m) for m in counts], schemas.BRONZE_SCHEMAS[table]).write.parquet(
            f"{root}/{table}.parquet"
        )
    landed, listed = [], []
    for month, n in {"2024-06": 4, "2024-07": 5}.items():
        for entity, record, fields in (
            ("Estabelecimentos0.zip", lambda i: _establishment(str(i), "9"), schemas.ESTABLISHMENT_FIELDS),
            ("Empresas0.zip", lambda i: _company(str(i)), schemas.COMPANY_FIELDS),
        ):
            content = zipped([tuple(record(i).get(f, "") for f in fields) for i in range(n)])
            landed.append((f"{month}/{entity}", month, entity, len(content), None, content))
            listed.append((f"{month}/{entity}", month, entity, "active", None))
    spark.createDataFrame(landed, schemas.LANDING).write.parquet(f"{root}/arquivos_landing.parquet")
    spark.createDataFrame(listed, schemas.MANIFEST).write.parquet(f"{root}/manifesto_arquivos.parquet")
    return root
