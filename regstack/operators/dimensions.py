"""Gold dimensions: the six code dimensions and the day calendar."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regstack import schemas
from regstack.functions import date_key
from regstack.operators import silver
from regstack.operators.aggregates import derive_by_rules

CALENDAR_START = dt.date(1900, 1, 1)

# Dimension name -> (code column, description column).
DIMENSION_COLUMNS = {
    "municipios": ("codigo_municipio", "descricao_municipio"),
    "cnaes": ("codigo_cnae", "descricao_cnae"),
    "natureza_juridica": ("codigo_natureza_juridica", "descricao_natureza_juridica"),
    "porte_empresa": ("codigo_porte_empresa", "descricao_porte_empresa"),
    "situacao_cadastral": ("codigo_situacao_cadastral", "descricao_situacao_cadastral"),
    "tipo_mudanca": ("codigo_tipo_mudanca", "descricao_tipo_mudanca"),
}


def gold_dimensions(
    spark: SparkSession, cities: DataFrame, activities: DataFrame, legal_natures: DataFrame
) -> dict[str, DataFrame]:
    """The six star-schema dimensions, each with its code and description."""
    return {
        "municipios": cities,
        "cnaes": activities,
        "natureza_juridica": legal_natures,
        "porte_empresa": silver.company_sizes(spark),
        "situacao_cadastral": silver.statuses(spark),
        "tipo_mudanca": silver.move_types(spark),
    }


def dimensions_long(dims: dict[str, DataFrame]) -> DataFrame:
    """All dimensions stacked as (dimension, code, description), codes as text."""
    parts = []
    for name, (code, description) in DIMENSION_COLUMNS.items():
        parts.append(
            dims[name].select(
                F.lit(name).alias("dimension"),
                F.col(code).cast("string").alias("code"),
                F.col(description).alias("description"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def calendar_end(as_of: dt.date) -> dt.date:
    """31 December of the year reached 1,095 days after `as_of`."""
    return dt.date((as_of + dt.timedelta(days=1095)).year, 12, 31)


def _names(values: list[str], index: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), index)


def date_spine(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day from `start` to `end`, both included, as column `Date`."""
    days = (end - start).days + 1
    return spark.range(days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("Date"))


def calendar(spark: SparkSession, as_of: dt.date, start: dt.date = CALENDAR_START) -> DataFrame:
    """One row per day from `start` through `calendar_end(as_of)`, Portuguese labels.

    Pure date arithmetic on a generated range: no clock or time zone is read.
    """
    d = F.col("Date")
    month_name = _names(schemas.MONTH_NAMES, F.month(d))
    weekday_name = _names(schemas.WEEKDAY_NAMES, F.dayofweek(d))
    q = F.quarter(d)
    rules = {
        "Data_Inteiro": date_key(d),
        "Ano": F.year(d),
        "Trimestre": q,
        "Mes": F.month(d),
        "Dia": F.dayofmonth(d),
        "Semana": F.weekofyear(d),
        "Trimestre_Nome": F.concat(q.cast("string"), F.lit("º trimestre")),
        "Trimestre_Nome_Abreviado": F.concat(F.lit("T"), q.cast("string")),
        "Trimestre_Numero_2d": F.lpad(q.cast("string"), 2, "0"),
        "Numero_Mes_2d": F.lpad(F.month(d).cast("string"), 2, "0"),
        "Dia_Numero_2d": F.lpad(F.dayofmonth(d).cast("string"), 2, "0"),
        "Dia_Semana_Numero": F.dayofweek(d),
        "Ano_Mes": F.concat(
            F.lpad(F.year(d).cast("string"), 4, "0"), F.lit("/"), F.lpad(F.month(d).cast("string"), 2, "0")
        ),
        "Nome_Mes_Completo": month_name,
        "Nome_Mes_Abreviado": F.substring(month_name, 1, 3),
        "Dia_Semana": weekday_name,
        "Dia_Semana_Abreviado": F.substring(weekday_name, 1, 3),
    }
    return derive_by_rules(date_spine(spark, start, calendar_end(as_of)), rules)


def dates_outside_calendar(
    bronze_establishments: DataFrame, as_of: dt.date, start: dt.date = CALENDAR_START
) -> DataFrame:
    """Valid raw opening and status dates that fall outside the calendar span, with row counts."""
    from regstack.functions import parse_compact_date

    end = calendar_end(as_of)
    stacked = bronze_establishments.select(
        F.explode(
            F.array(
                F.struct(F.lit("opening_date").alias("field"), F.col("Prop_10").alias("raw")),
                F.struct(F.lit("status_date").alias("field"), F.col("Prop_6").alias("raw")),
            )
        ).alias("v")
    ).select("v.field", "v.raw")
    parsed = stacked.withColumn("date", parse_compact_date("raw"))
    return (
        parsed.where(F.col("date").isNotNull() & ((F.col("date") < F.lit(start)) | (F.col("date") > F.lit(end))))
        .groupBy("field", "raw", "date")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
