"""Compare a Spark result with a DuckDB statement over the same bronze tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parents[1] / "regstack" / "plans" / "sql"
TABLES = [
    "estabelecimentos_bronze",
    "empresas_bronze",
    "cnaes_bronze",
    "municipios_bronze",
    "naturezas_bronze",
    "manifesto_arquivos",
    "arquivos_landing",
]


def oracle_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def run_oracle(name: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{data_dir}/{t}.parquet')")
    rel = con.execute((SQL_DIR / f"{name}.sql").read_text())
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).quantize(decimal.Decimal("0.01"))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dict):  # a struct
        v = tuple(v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def compare(spark_df, name: str, data_dir: str) -> tuple[bool, str]:
    cols, expected = run_oracle(name, data_dir)
    missing = [c for c in cols if c not in spark_df.columns]
    if missing or len(cols) != len(spark_df.columns):
        return False, f"columns differ: spark {spark_df.columns} oracle {cols}"
    got = [tuple(_norm(r[c]) for c in cols) for r in spark_df.select(*cols).collect()]
    want = [tuple(_norm(v) for v in r) for r in expected]
    cg, cw = Counter(got), Counter(want)
    if cg == cw:
        return True, f"{len(got)} rows"
    extra = list((cg - cw).elements())[:5]
    lacking = list((cw - cg).elements())[:5]
    return False, f"spark {len(got)} rows, oracle {len(want)}; only spark {extra}; only oracle {lacking}"
