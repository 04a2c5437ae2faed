"""Load checks and data-quality profiles of bronze and silver tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regstack import schemas
from regstack.functions import month_end, parse_compact_date
from regstack.operators.joins import stored


def shard_counts(df: DataFrame, table_name: str) -> DataFrame:
    """Rows per snapshot and shard of one table."""
    return df.groupBy("reference", "file_num").agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(table_name).alias("table_name"), "reference", "file_num", "rows"
    )


def audit_shard_counts(companies: DataFrame, establishments: DataFrame) -> DataFrame:
    return shard_counts(companies, "empresas").unionByName(shard_counts(establishments, "estabelecimentos"))


def audit_state_counts(establishments: DataFrame) -> DataFrame:
    return establishments.groupBy("uf", "reference").agg(F.count(F.lit(1)).alias("rows"))


def audit_opening_years(establishments: DataFrame) -> DataFrame:
    return establishments.groupBy(F.year("data_inicio_atividade").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def rows_in_year(establishments: DataFrame, year: int) -> DataFrame:
    """Silver rows whose opening date falls in `year` (NULL dates never match)."""
    return establishments.where(F.year("data_inicio_atividade") == year).select(
        *schemas.ESTABLISHMENT_KEY, "reference", "uf", "codigo_municipio", "codigo_cnae_primario", "data_inicio_atividade"
    )


def profile_columns(bronze: DataFrame, columns: list[str]) -> DataFrame:
    """Per snapshot and column: rows, NULLs, empty strings, exact distinct values, max length.

    Columns are stacked into (reference, column, value) and counted per
    distinct value first, so every measure, including the exact distinct
    count, comes from one partially aggregated shuffle.
    """
    stacked = bronze.select(
        "reference",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in columns])).alias("v"),
    ).select("reference", "v.column", "v.value")
    per_value = stacked.groupBy("reference", "column", "value").agg(F.count(F.lit(1)).alias("n"))
    v = F.col("value")
    return per_value.groupBy("reference", "column").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(v.isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("nulls"),
        F.coalesce(F.sum(F.when(v == "", F.col("n"))), F.lit(0)).cast("bigint").alias("empties"),
        F.count(v).alias("distinct_values"),
        F.max(F.char_length(v)).cast("int").alias("max_length"),
    )


def profile_bronze_establishments(bronze: DataFrame) -> DataFrame:
    return profile_columns(bronze, schemas.positional(30))


def duplicate_establishment_keys(bronze: DataFrame) -> DataFrame:
    """Establishment keys delivered more than once in a snapshot, and how many versions differ.

    Repeated keys are found on the four key columns alone, a narrow shuffle;
    only rows of those keys are then grouped on all thirty columns. The
    repeated keys are stored first, so the planner sees when they are few and
    broadcasts them instead of shuffling the wide table. Identical
    copies collapse in that (partially aggregated) grouping, so a key copied
    millions of times costs one row per distinct version.
    """
    key = ["reference", "Prop_0", "Prop_1", "Prop_2"]
    repeated = stored(
        bronze.groupBy(*key).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    )
    rows = bronze.join(repeated.select(*key), key, "left_semi")
    versions = rows.groupBy(*key, *schemas.positional(30)[3:]).agg(F.count(F.lit(1)).alias("n"))
    per_key = versions.groupBy(*key).agg(F.count(F.lit(1)).alias("distinct_versions"))
    return repeated.join(per_key, key).select(
        "reference",
        F.col("Prop_0").alias("cnpj_basico"),
        F.col("Prop_1").alias("cnpj_ordem"),
        F.col("Prop_2").alias("cnpj_dv"),
        "copies",
        "distinct_versions",
    )


def implausible_dates(bronze: DataFrame) -> DataFrame:
    """Classify raw status and opening dates per snapshot: null, unparseable, before_1900, after_snapshot, ok."""
    stacked = bronze.select(
        "reference",
        F.explode(
            F.array(
                F.struct(F.lit("status_date").alias("field"), F.col("Prop_6").alias("raw")),
                F.struct(F.lit("opening_date").alias("field"), F.col("Prop_10").alias("raw")),
            )
        ).alias("v"),
    ).select("reference", "v.field", "v.raw")
    d = parse_compact_date("raw")
    cls = (
        F.when(F.col("raw").isNull(), "null")
        .when(d.isNull(), "unparseable")
        .when(d < F.lit("1900-01-01").cast("date"), "before_1900")
        .when(d > month_end("reference"), "after_snapshot")
        .otherwise("ok")
    )
    return stacked.groupBy("reference", "field", cls.alias("class")).agg(F.count(F.lit(1)).alias("rows"))


def orphan_establishments(establishments: DataFrame, companies: DataFrame) -> DataFrame:
    """Establishment rows whose root has no company row in the same snapshot."""
    roots = companies.select("reference", "cnpj_basico").distinct()
    return establishments.join(roots, ["reference", "cnpj_basico"], "left_anti").select(
        "reference", *schemas.ESTABLISHMENT_KEY, "uf", "codigo_municipio", "codigo_situacao_cadastral"
    )


def reconcile_facts(
    establishments: DataFrame,
    companies: DataFrame,
    status_fact: DataFrame,
    openings_fact: DataFrame,
    moves_fact: DataFrame,
) -> DataFrame:
    """Per snapshot, check that the facts add up to the joined establishment rows."""
    from regstack.operators.facts import company_counts

    counted = [code for code, _ in schemas.STATUS_MEASURES]
    est = establishments.groupBy("reference", "cnpj_basico").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(~F.coalesce(F.col("codigo_situacao_cadastral").isin(counted), F.lit(False))).alias("_other"),
    )
    roots = company_counts(companies).groupBy("reference", "cnpj_basico").agg(F.sum("_m").alias("_m"))
    joined = (
        est.join(roots, ["reference", "cnpj_basico"])
        .groupBy(F.col("reference").alias("referencia"))
        .agg(
            F.sum(F.col("_n") * F.col("_m")).cast("bigint").alias("joined_rows"),
            F.sum(F.col("_other") * F.col("_m")).cast("bigint").alias("other_status"),
        )
    )
    openings = openings_fact.groupBy("referencia").agg(
        F.sum("quantidade_empresas_abertas").cast("bigint").alias("openings")
    )
    status = status_fact.groupBy("referencia").agg(
        sum(F.coalesce(F.sum(m), F.lit(0)) for _, m in schemas.STATUS_MEASURES).cast("bigint").alias("status_total")
    )
    moves = moves_fact.groupBy(F.col("referencia_destino").alias("referencia")).agg(
        F.sum("quantidade_mudancas").cast("bigint").alias("moves_in")
    )
    out = (
        joined.join(openings, "referencia", "full")
        .join(status, "referencia", "full")
        .join(moves, "referencia", "left")
        .fillna(0, ["joined_rows", "other_status", "openings", "status_total", "moves_in"])
    )
    return out.select(
        "referencia",
        "joined_rows",
        "openings",
        "status_total",
        "other_status",
        "moves_in",
        (
            (F.col("openings") == F.col("joined_rows"))
            & (F.col("status_total") + F.col("other_status") == F.col("joined_rows"))
        ).alias("balanced"),
    )


def companies_vs_establishments(establishments: DataFrame) -> DataFrame:
    """Distinct roots, head offices and rows per snapshot and state (two-phase, no Expand)."""
    per_root = establishments.groupBy("reference", "uf", "cnpj_basico").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("identificador_matriz_filial") == "1").alias("_h")
    )
    return per_root.groupBy("reference", "uf").agg(
        F.count(F.lit(1)).alias("companies"),
        F.sum("_h").cast("bigint").alias("head_offices"),
        F.sum("_n").cast("bigint").alias("establishments"),
    ).withColumn("branches_per_company", F.col("establishments") / F.col("companies"))


def approx_distinct_companies_by_state(establishments: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rows and a HyperLogLog++ estimate of distinct roots per snapshot and state."""
    return establishments.groupBy("reference", "uf").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("cnpj_basico", rsd).cast("double").alias("companies_estimate"),
    )


def duplicate_company_roots(bronze_companies: DataFrame) -> DataFrame:
    """Company roots delivered more than once in a snapshot, and whether copies agree.

    Like the establishment check: repeated roots are found on two narrow
    columns first, and only their rows are compared on every column;
    `capital_versions` and `size_versions` count the distinct values of the
    two fields that feed the facts (NULL counted as a value).
    """
    key = ["reference", "Prop_0"]
    repeated = stored(
        bronze_companies.groupBy(*key).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    )
    rows = bronze_companies.join(repeated.select(*key), key, "left_semi")
    versions = rows.groupBy(*key, *schemas.positional(7)[1:]).agg(F.count(F.lit(1)).alias("n"))
    per_root = versions.groupBy(*key).agg(
        F.count(F.lit(1)).alias("distinct_versions"),
        F.count_distinct(F.struct("Prop_4")).alias("capital_versions"),
        F.count_distinct(F.struct("Prop_5")).alias("size_versions"),
    )
    return repeated.join(per_root, key).select(
        "reference",
        F.col("Prop_0").alias("cnpj_basico"),
        "copies",
        "distinct_versions",
        "capital_versions",
        "size_versions",
    )


SHARDS = [str(n) for n in range(10)]


def snapshot_completeness(counts: DataFrame, months: dict[str, str], sharded: dict[str, bool]) -> DataFrame:
    """Per month and entity, which shards are missing and how many rows came, also where nothing was delivered.

    `counts` has the rows of each reference, entity and file_num; `months`
    says where each month's rows come from, and `sharded` which entities
    arrive in SHARDS. The result has one row for each of their combinations.
    """
    spark = counts.sparkSession
    expected = [(m, e, source, SHARDS if split else []) for m, source in months.items() for e, split in sharded.items()]
    grid = spark.createDataFrame(expected, "reference string, entity string, source string, shards array<string>")
    rows = counts.groupBy("reference", "entity").agg(F.sum("rows").alias("rows"), F.collect_set("file_num").alias("found"))
    missing = F.array_except("shards", F.coalesce("found", F.array().cast("array<string>")))
    found = grid.join(rows, ["reference", "entity"], "left").select(
        "reference", "entity", "source", F.coalesce("rows", F.lit(0)).alias("rows"), F.sort_array(missing).alias("missing_shards")
    )
    before = F.lag("rows").over(Window.partitionBy("entity").orderBy("reference"))
    complete = (F.col("rows") > 0) & (F.size("missing_shards") == 0)
    return found.select("reference", "entity", "source", "rows", before.alias("previous_rows"), "missing_shards", complete.alias("complete"))


# Where the codes of each fact are looked up: fact column -> (dimension table, its code column).
_FACT_CODES = {
    "codigo_cnae_primario": ("dim_cnaes", "codigo_cnae"),
    "codigo_natureza_juridica": ("dim_natureza_juridica", "codigo_natureza_juridica"),
    "codigo_porte_empresa": ("dim_porte_empresa", "codigo_porte_empresa"),
}
STAR = {
    "status": ("fato_situacao_cadastral", "referencia", _FACT_CODES | {"codigo_municipio": ("dim_municipios", "codigo_municipio")}),
    "openings": (
        "fato_abertura_empresa",
        "referencia",
        _FACT_CODES | {"codigo_municipio": ("dim_municipios", "codigo_municipio"), "data_inicio_atividade": ("dim_calendario", "Date")},
    ),
    "moves": (
        "fato_mudanca_endereco",
        "referencia_destino",
        _FACT_CODES
        | {f"codigo_municipio_{end}": ("dim_municipios", "codigo_municipio") for end in ("origem", "destino")}
        | {
            "codigo_situacao_cadastral": ("dim_situacao_cadastral", "codigo_situacao_cadastral"),
            "codigo_tipo_mudanca": ("dim_tipo_mudanca", "codigo_tipo_mudanca"),
        },
    ),
}


def unmatched_dimension_codes(spark: SparkSession, schema: str = "gold") -> DataFrame:
    """Fact values without a row in their dimension, from the star schema's tables by name.

    A fact is read once: its values are stacked and counted before they meet
    the codes of all dimensions in one join. NULL has no row in any.
    """
    found = []
    for fact, (table, month, lookups) in STAR.items():
        rows = spark.table(f"{schema}.{table}")
        total = sum(F.col(f.name) for f in rows.schema.fields if f.name.startswith("quantidade_"))
        values = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in lookups]
        stacked = rows.select(F.col(month).alias("referencia"), total.alias("total"), F.explode(F.array(*values)).alias("v"))
        counted = stacked.groupBy("referencia", "v.column_name", "v.value").agg(
            F.count("*").alias("fact_rows"), F.sum("total").cast("bigint").alias("total")
        )
        known = [
            spark.table(f"{schema}.{name}").select(F.lit(c).alias("column_name"), F.col(code).cast("string").alias("value"))
            for c, (name, code) in lookups.items()
        ]
        missing = counted.join(reduce(DataFrame.union, known), ["column_name", "value"], "left_anti")
        found.append(missing.select(F.lit(fact).alias("fact"), "referencia", "column_name", "value", "fact_rows", "total"))
    return reduce(DataFrame.union, found)
