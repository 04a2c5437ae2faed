"""Profiles of one snapshot and of company capital.

Each is one or two partially aggregated groupings; windows, where used, run
over already-aggregated rows (per city and activity), never over raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regstack.functions import month_end, month_start


def closures_by_month(establishments: DataFrame) -> DataFrame:
    closed = establishments.where(
        (F.col("codigo_situacao_cadastral") == "08") & F.col("data_situacao_cadastral").isNotNull()
    )
    return closed.groupBy(F.date_format("data_situacao_cadastral", "yyyy-MM").alias("mes"), "uf").agg(
        F.count(F.lit(1)).alias("closures")
    )


def cohort_survival(establishments: DataFrame) -> DataFrame:
    rows = establishments.where(F.col("data_inicio_atividade").isNotNull())
    s = F.col("codigo_situacao_cadastral")
    return rows.groupBy(F.year("data_inicio_atividade").cast("int").alias("ano")).agg(
        F.count(F.lit(1)).alias("opened"),
        F.count_if(s == "02").alias("active"),
        F.count_if(s == "08").alias("closed"),
    ).withColumn("survival_rate", F.col("active") / F.col("opened"))


def activity_mix_by_city(establishments: DataFrame, k: int = 3) -> DataFrame:
    """Top-k activities per city with their share of the city's rows.

    Windows run over (city, activity) counts, so a city holding a tenth of
    all rows still contributes one row per activity.
    """
    rows = establishments.where(F.col("codigo_municipio").isNotNull())
    counts = rows.groupBy("codigo_municipio", "codigo_cnae_primario").agg(F.count(F.lit(1)).alias("establishments"))
    by_city = Window.partitionBy("codigo_municipio")
    ranked = counts.withColumn("_total", F.sum("establishments").over(by_city)).withColumn(
        "rank",
        F.row_number()
        .over(by_city.orderBy(F.desc("establishments"), F.asc_nulls_last("codigo_cnae_primario")))
        .cast("int"),
    )
    return ranked.where(F.col("rank") <= k).select(
        "codigo_municipio",
        "rank",
        "codigo_cnae_primario",
        "establishments",
        (F.col("establishments") / F.col("_total")).cast("double").alias("share"),
    )


def top_activities_share(establishments: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Activities holding at least `min_share` of the rows, with their row counts.

    Counts are exact: the per-activity aggregation is partially combined on
    every mapper, so it costs one small shuffle, and the share threshold is
    applied against the exact total.
    """
    counts = establishments.groupBy("codigo_cnae_primario").agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n")).first()[0] or 0
    return counts.where(
        F.col("codigo_cnae_primario").isNotNull() & (F.col("_n") >= F.lit(total * min_share))
    ).select("codigo_cnae_primario", F.col("_n").cast("double").alias("rows_estimate"))


def openings_by_status(establishments: DataFrame, companies: DataFrame) -> DataFrame:
    """Joined rows per opening year and current status (each matching pair counts)."""
    from regstack.operators.facts import company_counts

    est = establishments.groupBy(
        "reference", "cnpj_basico", F.year("data_inicio_atividade").cast("int").alias("ano"), "codigo_situacao_cadastral"
    ).agg(F.count(F.lit(1)).alias("_n"))
    roots = company_counts(companies).groupBy("reference", "cnpj_basico").agg(F.sum("_m").alias("_m"))
    return (
        est.join(roots, ["reference", "cnpj_basico"])
        .groupBy("ano", "codigo_situacao_cadastral")
        .agg(F.sum(F.col("_n") * F.col("_m")).cast("bigint").alias("openings"))
    )


def capital_by_legal_nature(typed_companies: DataFrame) -> DataFrame:
    per_root = typed_companies.groupBy("codigo_natureza_juridica", "cnpj_basico").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum("capital_social").alias("_cap"),
        F.count_if(F.col("capital_social").isNull()).alias("_missing"),
    )
    return per_root.groupBy("codigo_natureza_juridica").agg(
        F.count(F.lit(1)).alias("companies"),
        F.sum("_rows").cast("bigint").alias("company_rows"),
        F.sum("_cap").cast("decimal(28,2)").alias("capital_total"),
        F.sum("_missing").cast("bigint").alias("capital_missing"),
    )


def capital_quantiles_by_size(typed_companies: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of share capital per size class."""
    rows = typed_companies.where(F.col("capital_social").isNotNull())
    q = F.percentile_approx(F.col("capital_social").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("codigo_porte_empresa").agg(F.count(F.lit(1)).alias("companies"), q.alias("_q")).select(
        "codigo_porte_empresa",
        "companies",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def openings_and_closures_by_state(establishments: DataFrame) -> DataFrame:
    """Per snapshot and state: establishments opened in the snapshot's own month, closures dated
    in that month, and the net change; the month-on-month flow behind the status stocks."""
    same_month = F.date_format("data_inicio_atividade", "yyyy-MM") == F.col("reference")
    closed = (F.col("codigo_situacao_cadastral") == "08") & (
        F.date_format("data_situacao_cadastral", "yyyy-MM") == F.col("reference")
    )
    return establishments.groupBy("reference", "uf").agg(
        F.count_if(F.coalesce(same_month, F.lit(False))).alias("opened"),
        F.count_if(F.coalesce(closed, F.lit(False))).alias("closed"),
    ).withColumn("net", F.col("opened") - F.col("closed"))


def openings_vs_closures_by_city(establishments: DataFrame, cities: DataFrame, months: int = 12) -> DataFrame:
    """Per snapshot and city: openings and closures dated in the trailing `months` months, and the balance.

    The window runs from the first day of the month `months - 1` before the
    snapshot through the snapshot's last day. A closure is a row with status
    '08' whose status date falls in the window; NULL dates never count. One
    partially aggregated grouping per (snapshot, city); the city lookup is
    reduced to one name per code first, so repeated lookup rows cannot
    duplicate a city.
    """
    start = F.add_months(month_start("reference"), -(months - 1))
    end = month_end("reference")

    def within(c: str):
        return F.coalesce((F.col(c) >= start) & (F.col(c) <= end), F.lit(False))

    closed = F.coalesce(F.col("codigo_situacao_cadastral") == "08", F.lit(False)) & within("data_situacao_cadastral")
    counts = establishments.groupBy("reference", "codigo_municipio").agg(
        F.count_if(within("data_inicio_atividade")).alias("opened"),
        F.count_if(closed).alias("closed"),
    )
    names = cities.groupBy("codigo_municipio").agg(F.min("descricao_municipio").alias("descricao_municipio"))
    return counts.join(names, "codigo_municipio", "left").select(
        "reference",
        "codigo_municipio",
        "descricao_municipio",
        "opened",
        "closed",
        (F.col("opened") - F.col("closed")).alias("net"),
    )


def secondary_activity_counts(establishments: DataFrame, activities: DataFrame) -> DataFrame:
    """Establishments listing each secondary activity code (comma-separated field), with its description.

    The list is split per row (a few dozen codes at most). An establishment
    delivered twice counts once for a code.
    """
    code = F.explode(F.split("codigo_cnae_secundario", ",")).alias("codigo_cnae")
    codes = establishments.select("cnpj_basico", "cnpj_ordem", "cnpj_dv", code).where(F.col("codigo_cnae") != "").distinct()
    counts = codes.groupBy("codigo_cnae").agg(F.count(F.lit(1)).alias("establishments"))
    return counts.join(activities, "codigo_cnae", "left").select("codigo_cnae", "descricao_cnae", "establishments")


def companies_by_state_count(establishments: DataFrame) -> DataFrame:
    """Per snapshot, how many company roots have establishments in 1, 2, 3, ... states.

    Two partially aggregated groupings over distinct (snapshot, root, state)
    rows, so a root with millions of branches costs one row per state.
    """
    spread = (
        establishments.select("reference", "cnpj_basico", "uf")
        .distinct()
        .groupBy("reference", "cnpj_basico")
        .agg(F.count(F.lit(1)).cast("int").alias("states"))
    )
    return spread.groupBy("reference", "states").agg(F.count(F.lit(1)).alias("companies"))
