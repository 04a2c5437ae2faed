"""The three gold facts: registration status, openings and address moves.

Both sides of every join are pre-aggregated first. Partial aggregation runs
before the shuffle, so a root or establishment key repeated millions of times
collapses to one row per distinct attribute combination on each mapper; the
join then multiplies the two counts instead of emitting every pair of copies.
The result is exactly the count of matching row pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regstack import schemas
from regstack.functions import next_month
from regstack.operators.aggregates import classify_move, filter_changed

_EST_ATTRS = ["codigo_cnae_primario", "uf", "codigo_municipio"]
_COMPANY_ATTRS = ["codigo_natureza_juridica", "codigo_porte_empresa"]


def company_counts(companies: DataFrame) -> DataFrame:
    """Company rows per snapshot, root, legal nature and size."""
    return companies.groupBy("reference", "cnpj_basico", *_COMPANY_ATTRS).agg(F.count(F.lit(1)).alias("_m"))


def _status_measures(weight: str) -> list:
    return [
        F.sum(F.col(f"_s{code}") * F.col(weight)).cast("bigint").alias(measure)
        for code, measure in schemas.STATUS_MEASURES
    ]


def joined_counts(establishments: DataFrame, companies: DataFrame, extra: list[str] = ()) -> DataFrame:
    """Establishments joined to same-snapshot companies, pre-aggregated.

    One row per (reference, root, activity, state, city, *extra, nature,
    size) with `_n` joined rows and `_sXX` joined rows of each counted
    status. Orphans (no company row for the root in that snapshot) drop out.
    """
    est = establishments.groupBy("reference", "cnpj_basico", *_EST_ATTRS, *extra).agg(
        F.count(F.lit(1)).alias("_n"),
        *[
            F.count_if(F.col("codigo_situacao_cadastral") == code).alias(f"_s{code}")
            for code, _ in schemas.STATUS_MEASURES
        ],
    )
    return est.join(company_counts(companies), ["reference", "cnpj_basico"])


def status_fact(establishments: DataFrame, companies: DataFrame) -> DataFrame:
    """Active, suspended, unfit and closed establishments per snapshot and slice.

    Statuses compare as given ('2' is not '02'); other statuses count in no
    measure but still form their group, possibly all zeros.
    """
    j = joined_counts(establishments, companies)
    return j.groupBy(F.col("reference").alias("referencia"), *schemas.FACT_KEYS[1:]).agg(
        *_status_measures("_m")
    )


FACT_BASE_MEASURES = ["_n", *[f"_s{code}" for code, _ in schemas.STATUS_MEASURES]]


def fact_base(establishments: DataFrame, companies: DataFrame) -> DataFrame:
    """Joined rows at the openings grain, with the four status counts alongside.

    Both the status fact and the openings fact are aggregations of this one
    table, so a load that builds both joins establishments to companies once.
    """
    j = joined_counts(establishments, companies, ["data_inicio_atividade"])
    return j.groupBy(F.col("reference").alias("referencia"), *schemas.FACT_KEYS[1:], "data_inicio_atividade").agg(
        *[F.sum(F.col(c) * F.col("_m")).cast("bigint").alias(c) for c in FACT_BASE_MEASURES]
    )


def status_from_base(base: DataFrame) -> DataFrame:
    return base.groupBy(*schemas.FACT_KEYS).agg(
        *[F.sum(f"_s{code}").cast("bigint").alias(m) for code, m in schemas.STATUS_MEASURES]
    )


def openings_from_base(base: DataFrame) -> DataFrame:
    return base.select(*schemas.FACT_KEYS, "data_inicio_atividade", F.col("_n").alias("quantidade_empresas_abertas"))


def openings_fact(establishments: DataFrame, companies: DataFrame) -> DataFrame:
    """Establishments per opening date and slice, any status, every snapshot."""
    j = joined_counts(establishments, companies, ["data_inicio_atividade"])
    return j.groupBy(
        F.col("reference").alias("referencia"), *schemas.FACT_KEYS[1:], "data_inicio_atividade"
    ).agg(F.sum(F.col("_n") * F.col("_m")).cast("bigint").alias("quantidade_empresas_abertas"))


def _positions(establishments: DataFrame) -> DataFrame:
    """Establishment rows per key, snapshot and the attributes a move needs."""
    return establishments.groupBy(
        *schemas.ESTABLISHMENT_KEY,
        "reference",
        "codigo_cnae_primario",
        "codigo_situacao_cadastral",
        "uf",
        "codigo_municipio",
    ).agg(F.count(F.lit(1)).alias("_n"))


def moves_fact(
    establishments: DataFrame,
    companies: DataFrame,
    pair: tuple[str, str] | None = None,
) -> DataFrame:
    """Establishments whose state or city changed between two snapshots.

    With `pair=None` every snapshot is compared with its previous calendar
    month in one job (a gap month yields nothing); with `pair=(O, D)` only
    origin O against destination D. A NULL city on either side is never a
    difference; origin activity, status, nature and size are kept; a root
    without a company row at the origin has no moves.
    """
    if pair is not None:
        origin, destination = pair
        establishments = establishments.where(F.col("reference").isin(origin, destination))
    pos = _positions(establishments)
    if pair is None:
        o_ref = F.col("reference")
        d_ref = next_month("reference")
        o_rows, d_rows = pos, pos
    else:
        o_ref, d_ref = F.lit(origin), F.lit(destination)
        o_rows = pos.where(F.col("reference") == origin)
        d_rows = pos.where(F.col("reference") == destination)
    o = o_rows.select(
        *schemas.ESTABLISHMENT_KEY,
        o_ref.alias("referencia_origem"),
        d_ref.alias("referencia_destino"),
        "codigo_cnae_primario",
        "codigo_situacao_cadastral",
        F.col("uf").alias("uf_origem"),
        F.col("codigo_municipio").alias("codigo_municipio_origem"),
        F.col("_n").alias("_no"),
    )
    d = d_rows.select(
        *schemas.ESTABLISHMENT_KEY,
        F.col("reference").alias("referencia_destino"),
        F.col("uf").alias("uf_destino"),
        F.col("codigo_municipio").alias("codigo_municipio_destino"),
        F.col("_n").alias("_nd"),
    )
    moved = filter_changed(
        o.join(d, [*schemas.ESTABLISHMENT_KEY, "referencia_destino"]),
        [("uf_origem", "uf_destino"), ("codigo_municipio_origem", "codigo_municipio_destino")],
    )
    comp = company_counts(companies).withColumnRenamed("reference", "referencia_origem")
    if pair is not None:
        comp = comp.where(F.col("referencia_origem") == origin)
    joined = moved.join(comp, ["cnpj_basico", "referencia_origem"])
    return (
        joined.withColumn("codigo_tipo_mudanca", classify_move("uf_origem", "uf_destino"))
        .groupBy(*schemas.MOVE_KEYS)
        .agg(F.sum(F.col("_no") * F.col("_nd") * F.col("_m")).cast("bigint").alias("quantidade_mudancas"))
        .select(*[f.name for f in schemas.MOVES_FACT.fields])
    )


def status_totals(establishments: DataFrame, companies: DataFrame, keys: list[str]) -> DataFrame:
    """The four status measures of the joined rows at a coarser establishment grain.

    Equal to summing the status fact over `keys` (establishment columns),
    without building the fact's full grain: establishments collapse to
    (snapshot, root, *keys) before the shuffle and each root's company rows
    to one count, since legal nature and size are not needed.
    """
    est = establishments.groupBy("reference", "cnpj_basico", *keys).agg(
        *[
            F.count_if(F.col("codigo_situacao_cadastral") == code).alias(f"_s{code}")
            for code, _ in schemas.STATUS_MEASURES
        ],
    )
    roots = companies.groupBy("reference", "cnpj_basico").agg(F.count(F.lit(1)).alias("_m"))
    joined = est.join(roots, ["reference", "cnpj_basico"])
    return joined.groupBy(F.col("reference").alias("referencia"), *keys).agg(*_status_measures("_m"))
