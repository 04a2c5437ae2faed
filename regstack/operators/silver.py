"""Bronze to silver: naming, lineage, date parsing and the state filter.

All operators are narrow projections and filters, so the only shuffle of a
silver load is the one that sizes its files; they compose with the gold
operators without materialising anything in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regstack import schemas
from regstack.functions import alphabetic, decimal_comma, parse_compact_date, state_rejection_reason
from regstack.sources.bronze import check_columns


def rename_positional(df: DataFrame, names: list[str], keep: list[str] = ()) -> DataFrame:
    """Give Prop_i the i-th business name, after checking the width."""
    check_columns(df.columns, schemas.positional(len(names)), "positional input")
    return df.select(
        *[F.col(f"Prop_{i}").alias(n) for i, n in enumerate(names)],
        *[F.col(c) for c in keep],
    )


def silver_companies(bronze: DataFrame) -> DataFrame:
    """Companies with business names: no filter, cast, trim or dedup."""
    return rename_positional(bronze, schemas.COMPANY_FIELDS, schemas.LINEAGE)


SILVER_ESTABLISHMENT_COLUMNS = (
    [n for n in schemas.ESTABLISHMENT_FIELDS if n not in schemas.DROPPED_DATE_STRINGS]
    + schemas.LINEAGE
    + [new for new, _ in schemas.PARSED_DATES]
)


def silver_establishments(bronze: DataFrame) -> DataFrame:
    """Establishments with business names, parsed dates and a valid-looking state.

    Rows whose state is not one or more ASCII letters are dropped (see
    `rejected_state_rows` for the quarantine); the raw opening and status date
    strings are replaced by dates. One filter and one projection, so the plan
    stays flat however many columns are named.
    """
    check_columns(bronze.columns, schemas.positional(30), "establishment input")
    position = {name: f"Prop_{i}" for i, name in enumerate(schemas.ESTABLISHMENT_FIELDS)}
    named = {name: F.col(prop).alias(name) for name, prop in position.items()}
    named.update({c: F.col(c) for c in schemas.LINEAGE})
    named.update({new: parse_compact_date(position[raw]).alias(new) for new, raw in schemas.PARSED_DATES})
    return bronze.where(alphabetic(position["uf"])).select(*[named[c] for c in SILVER_ESTABLISHMENT_COLUMNS])


def rejected_state_rows(bronze: DataFrame) -> DataFrame:
    """Bronze establishment rows the state filter removes, with the reason."""
    check_columns(bronze.columns, schemas.positional(30), "establishment input")
    return bronze.where(~alphabetic("Prop_19")).select(
        "reference",
        "file_num",
        F.col("Prop_0").alias("cnpj_basico"),
        F.col("Prop_1").alias("cnpj_ordem"),
        F.col("Prop_2").alias("cnpj_dv"),
        F.col("Prop_19").alias("uf"),
        state_rejection_reason("Prop_19").alias("reason"),
    )


def typed_companies(companies: DataFrame) -> DataFrame:
    """Silver companies with share capital as decimal(18,2) instead of comma text."""
    return companies.withColumn("capital_social", decimal_comma("capital_social"))


def lookup(bronze: DataFrame, code: str, description: str, reference: str | None) -> DataFrame:
    """A code lookup taken from one snapshot, values unchanged."""
    rows = bronze if reference is None else bronze.where(F.col("reference") == reference)
    return rows.select(F.col("Prop_0").alias(code), F.col("Prop_1").alias(description))


def fixed_table(spark: SparkSession, rows: list[tuple], ddl: str) -> DataFrame:
    """A small literal table."""
    return spark.createDataFrame(rows, ddl)


def company_sizes(spark: SparkSession) -> DataFrame:
    return fixed_table(spark, schemas.COMPANY_SIZES, "codigo_porte_empresa string, descricao_porte_empresa string")


def statuses(spark: SparkSession) -> DataFrame:
    return fixed_table(
        spark, schemas.STATUSES, "codigo_situacao_cadastral string, descricao_situacao_cadastral string"
    )


def move_types(spark: SparkSession) -> DataFrame:
    return fixed_table(spark, schemas.MOVE_TYPES, "codigo_tipo_mudanca int, descricao_tipo_mudanca string")


def unknown_codes(values: DataFrame, column: str, table: DataFrame, code: str) -> DataFrame:
    """Distinct values of `column` (NULL included) without an exact row in `table`, with row counts.

    The code table is a literal of a handful of rows, so it is broadcast.
    """
    counted = values.groupBy(F.col(column).alias("value")).count()
    return counted.join(
        F.broadcast(table.select(F.col(code).alias("value"))),
        on="value",
        how="left_anti",
    ).withColumnRenamed("count", "rows")
