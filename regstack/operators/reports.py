"""Reports over the gold facts: the dashboard's slices and the published findings.

Reports read the pre-aggregated facts, never silver, so their cost follows
the size of the star schema. Status counts and openings are stocks repeated
in every snapshot, so those reports fix one snapshot (default the newest) or
group by it; only moves add up across snapshots.

Rankings break ties by ascending code. Top-k is `orderBy(...).limit(k)`,
which Spark runs as a per-partition top-k merged at the end, never a global
sort or a single-partition window over the whole input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regstack import schemas

STATUS_SHORT = [
    ("ativas", "quantidade_empresas_ativas"),
    ("suspensas", "quantidade_empresas_suspensas"),
    ("inaptas", "quantidade_empresas_inaptas"),
    ("baixadas", "quantidade_empresas_baixadas"),
]

STATUS_DIMS = ["uf", "codigo_municipio", "codigo_cnae_primario", "codigo_natureza_juridica", "codigo_porte_empresa"]
MOVE_DIMS = [
    "uf_origem",
    "uf_destino",
    "codigo_municipio_origem",
    "codigo_municipio_destino",
    "codigo_cnae_primario",
    "codigo_situacao_cadastral",
    "codigo_natureza_juridica",
    "codigo_porte_empresa",
]


def _check_dim(dim: str, allowed: list[str]) -> None:
    if dim not in allowed:
        raise ValueError(f"dim must be one of {allowed}, got {dim!r}")


def latest_value(df: DataFrame, column: str) -> str | None:
    return df.agg(F.max(column)).first()[0]


def of_snapshot(fact: DataFrame, month: str | None, column: str = "referencia") -> DataFrame:
    """Rows of one snapshot, the newest when `month` is None."""
    if month is None:
        month = latest_value(fact, column)
    return fact.where(F.col(column) == month)


def _status_sums() -> list[Column]:
    return [F.coalesce(F.sum(m), F.lit(0)).cast("bigint").alias(short) for short, m in STATUS_SHORT]


def _ranked(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """Top k rows by `order`, numbered 1..k."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


# status ---------------------------------------------------------------------


def status_by_snapshot_and_state(status_fact: DataFrame) -> DataFrame:
    """The four status totals per snapshot and state."""
    return status_fact.groupBy("referencia", "uf").agg(*_status_sums())


def slice_fact(fact: DataFrame, **filters: list | None) -> DataFrame:
    """Rows whose value is in every given list; None in a list matches NULL."""
    out = fact
    for column, values in filters.items():
        if values is None:
            continue
        if column not in fact.columns:
            raise ValueError(f"unknown column {column!r}")
        present = [v for v in values if v is not None]
        cond = F.col(column).isin(present) if present else F.lit(False)
        if len(present) != len(values):
            cond = cond | F.col(column).isNull()
        out = out.where(cond)
    return out


def status_trend(status_fact: DataFrame) -> DataFrame:
    """Each status total per snapshot and its change from the previous delivered snapshot."""
    totals = status_fact.groupBy("referencia").agg(*[F.sum(m).cast("bigint").alias(s) for s, m in STATUS_SHORT])
    long = totals.unpivot("referencia", [s for s, _ in STATUS_SHORT], "status", "total")
    w = Window.partitionBy("status").orderBy("referencia")
    return long.select(
        "referencia", "status", "total", (F.col("total") - F.lag("total").over(w)).alias("change")
    )


def status_by_dimension(status_fact: DataFrame, dim: str, month: str | None = None) -> DataFrame:
    _check_dim(dim, STATUS_DIMS)
    rows = of_snapshot(status_fact, month)
    return rows.groupBy(F.col(dim).cast("string").alias("dim_value")).agg(*_status_sums())


def status_totals_long(status_fact: DataFrame, month: str | None = None) -> DataFrame:
    """Exactly four rows, one per counted status, with its total."""
    rows = of_snapshot(status_fact, month)
    sums = rows.agg(*[F.coalesce(F.sum(m), F.lit(0)).cast("bigint").alias(code) for code, m in schemas.STATUS_MEASURES])
    long = sums.unpivot([], [code for code, _ in schemas.STATUS_MEASURES], "codigo_situacao_cadastral", "total")
    names = dict(schemas.STATUSES)
    return long.select(
        "codigo_situacao_cadastral",
        F.element_at(
            F.create_map(*[F.lit(x) for code, _ in schemas.STATUS_MEASURES for x in (code, names[code])]),
            F.col("codigo_situacao_cadastral"),
        ).alias("descricao_situacao_cadastral"),
        "total",
    )


def top_active_activities(
    status_fact: DataFrame, activities: DataFrame, month: str | None = None, k: int = 3
) -> DataFrame:
    rows = of_snapshot(status_fact, month)
    sums = rows.groupBy("codigo_cnae_primario").agg(F.sum("quantidade_empresas_ativas").cast("bigint").alias("ativas"))
    top = _ranked(sums, [F.desc("ativas"), F.asc_nulls_last("codigo_cnae_primario")], k)
    labels = activities.select(F.col("codigo_cnae").alias("codigo_cnae_primario"), "descricao_cnae")
    return top.join(labels, "codigo_cnae_primario", "left").select(
        "rank", "codigo_cnae_primario", "descricao_cnae", "ativas"
    )


# moves ----------------------------------------------------------------------


def move_trend(moves_fact: DataFrame) -> DataFrame:
    """State and city moves per snapshot pair; a missing type gets 0."""
    sums = moves_fact.groupBy("referencia_origem", "referencia_destino").agg(
        *[
            F.coalesce(F.sum(F.when(F.col("codigo_tipo_mudanca") == t, F.col("quantidade_mudancas"))), F.lit(0))
            .cast("bigint")
            .alias(str(t))
            for t, _ in schemas.MOVE_TYPES
        ]
    )
    long = sums.unpivot(
        ["referencia_origem", "referencia_destino"], [str(t) for t, _ in schemas.MOVE_TYPES], "codigo_tipo_mudanca", "moves"
    )
    return long.withColumn("codigo_tipo_mudanca", F.col("codigo_tipo_mudanca").cast("int"))


def moves_by_dimension(moves_fact: DataFrame, dim: str) -> DataFrame:
    _check_dim(dim, MOVE_DIMS)
    return moves_fact.groupBy(F.col(dim).cast("string").alias("dim_value"), "codigo_tipo_mudanca").agg(
        F.sum("quantidade_mudancas").cast("bigint").alias("moves")
    )


def _flows_with_reverse(moves: DataFrame, a: str, b: str) -> DataFrame:
    """flow(A, B) and flow(B, A) side by side, from one aggregation of the moves.

    Moves are grouped by the unordered pair, summing each direction apart,
    then each pair yields one row per direction that has moves, so the
    reverse flow needs no second pass over the moves and no self-join.
    """
    lo, hi = F.least(F.col(a), F.col(b)), F.greatest(F.col(a), F.col(b))
    q = F.col("quantidade_mudancas")
    pairs = moves.groupBy(lo.alias("_lo"), hi.alias("_hi")).agg(
        F.sum(F.when(F.col(a) == lo, q)).cast("bigint").alias("_fwd"),
        F.sum(F.when(F.col(a) != lo, q)).cast("bigint").alias("_bwd"),
    )
    both = pairs.select(
        F.explode(
            F.array(
                F.struct(F.col("_lo").alias("_a"), F.col("_hi").alias("_b"), F.col("_fwd").alias("moves"),
                         F.col("_bwd").alias("reverse_moves")),
                F.struct(F.col("_hi").alias("_a"), F.col("_lo").alias("_b"), F.col("_bwd").alias("moves"),
                         F.col("_fwd").alias("reverse_moves")),
            )
        ).alias("f")
    ).select("f.*")
    return both.where(F.col("moves").isNotNull()).withColumn(
        "reverse_moves", F.coalesce("reverse_moves", F.lit(0)).cast("bigint")
    )


def _top_flows_with_reverse(flows: DataFrame, k: int) -> DataFrame:
    return _ranked(flows, [F.desc("moves"), F.asc("_a"), F.asc("_b")], k)


def top_state_flows(moves_fact: DataFrame, k: int = 5) -> DataFrame:
    flows = _flows_with_reverse(moves_fact.where(F.col("codigo_tipo_mudanca") == 1), "uf_origem", "uf_destino")
    return _top_flows_with_reverse(flows, k).select(
        "rank", F.col("_a").alias("uf_origem"), F.col("_b").alias("uf_destino"), "moves", "reverse_moves"
    )


def _city_moves(moves_fact: DataFrame) -> DataFrame:
    o, d = F.col("codigo_municipio_origem"), F.col("codigo_municipio_destino")
    return moves_fact.where(o.isNotNull() & d.isNotNull() & (o != d))


def top_city_flows(moves_fact: DataFrame, cities: DataFrame, k: int = 5) -> DataFrame:
    flows = _flows_with_reverse(_city_moves(moves_fact), "codigo_municipio_origem", "codigo_municipio_destino")
    top = _top_flows_with_reverse(flows, k)
    names = cities.select(F.col("codigo_municipio").alias("_code"), F.col("descricao_municipio").alias("_name"))
    return (
        top.join(names.withColumnsRenamed({"_code": "_a", "_name": "descricao_municipio_origem"}), "_a", "left")
        .join(names.withColumnsRenamed({"_code": "_b", "_name": "descricao_municipio_destino"}), "_b", "left")
        .select(
            "rank",
            F.col("_a").alias("codigo_municipio_origem"),
            "descricao_municipio_origem",
            F.col("_b").alias("codigo_municipio_destino"),
            "descricao_municipio_destino",
            "moves",
            "reverse_moves",
        )
    )


def flow_drilldown(moves_fact: DataFrame, uf_from: str, uf_to: str, k: int = 3) -> DataFrame:
    """The leading city pair of one state flow and that pair's top activities."""
    flow = moves_fact.where((F.col("uf_origem") == uf_from) & (F.col("uf_destino") == uf_to))
    pairs = flow.groupBy("codigo_municipio_origem", "codigo_municipio_destino").agg(
        F.sum("quantidade_mudancas").cast("bigint").alias("pair_moves")
    )
    lead = pairs.orderBy(
        F.desc("pair_moves"),
        F.asc_nulls_last("codigo_municipio_origem"),
        F.asc_nulls_last("codigo_municipio_destino"),
    ).limit(1)
    o, d = "codigo_municipio_origem", "codigo_municipio_destino"
    in_pair = flow.join(
        F.broadcast(lead.withColumnsRenamed({o: "_lo", d: "_ld"})),
        F.col(o).eqNullSafe(F.col("_lo")) & F.col(d).eqNullSafe(F.col("_ld")),
    )
    acts = in_pair.groupBy(o, d, "pair_moves", "codigo_cnae_primario").agg(
        F.sum("quantidade_mudancas").cast("bigint").alias("moves")
    )
    top = _ranked(acts, [F.desc("moves"), F.asc_nulls_last("codigo_cnae_primario")], k)
    return top.select(o, d, "pair_moves", "rank", "codigo_cnae_primario", "moves")


def net_migration(moves: DataFrame, origin: str, destination: str, name: str) -> DataFrame:
    """Inflow, outflow and net per place; each move row is read once and counted on both sides."""
    q = F.col("quantidade_mudancas")
    zero = F.lit(0).cast("bigint")
    sides = moves.select(
        F.explode(
            F.array(
                F.struct(F.col(destination).alias(name), q.alias("inflow"), zero.alias("outflow")),
                F.struct(F.col(origin).alias(name), zero.alias("inflow"), q.alias("outflow")),
            )
        ).alias("s")
    ).select("s.*")
    return (
        sides.groupBy(name)
        .agg(F.sum("inflow").cast("bigint").alias("inflow"), F.sum("outflow").cast("bigint").alias("outflow"))
        .withColumn("net", F.col("inflow") - F.col("outflow"))
    )


def net_migration_by_state(moves_fact: DataFrame) -> DataFrame:
    return net_migration(moves_fact.where(F.col("codigo_tipo_mudanca") == 1), "uf_origem", "uf_destino", "uf")


def net_migration_by_city(moves_fact: DataFrame) -> DataFrame:
    return net_migration(
        _city_moves(moves_fact), "codigo_municipio_origem", "codigo_municipio_destino", "codigo_municipio"
    )


def audit_move_rows(moves_fact: DataFrame, origin: str | None = None) -> DataFrame:
    rows = moves_fact if origin is None else moves_fact.where(F.col("referencia_origem") == origin)
    return rows.groupBy("referencia_origem", "referencia_destino", "codigo_tipo_mudanca").agg(
        F.count(F.lit(1)).alias("fact_rows"), F.sum("quantidade_mudancas").cast("bigint").alias("moves")
    )


# openings -------------------------------------------------------------------


def _has_calendar_day(d: Column) -> Column:
    return d.isNotNull() & (d >= F.lit("1900-01-01").cast("date"))


def openings_by_period(openings_fact: DataFrame, grain: str = "year", month: str | None = None) -> DataFrame:
    if grain not in ("year", "quarter", "month"):
        raise ValueError(f"grain must be year, quarter or month, got {grain!r}")
    d = F.col("data_inicio_atividade")
    ok = _has_calendar_day(d)
    ano = F.when(ok, F.year(d))
    tri = F.when(ok, F.quarter(d)) if grain in ("quarter", "month") else F.lit(None)
    mes = F.when(ok, F.month(d)) if grain == "month" else F.lit(None)
    rows = of_snapshot(openings_fact, month)
    return rows.groupBy(
        ano.cast("int").alias("ano"), tri.cast("int").alias("trimestre"), mes.cast("int").alias("mes")
    ).agg(F.sum("quantidade_empresas_abertas").cast("bigint").alias("openings"))


def openings_by_dimension(openings_fact: DataFrame, dim: str, month: str | None = None) -> DataFrame:
    _check_dim(dim, STATUS_DIMS)
    rows = of_snapshot(openings_fact, month)
    return rows.groupBy(F.col(dim).cast("string").alias("dim_value")).agg(
        F.sum("quantidade_empresas_abertas").cast("bigint").alias("openings")
    )


def _openings_per_year(openings_fact: DataFrame, month: str | None, *keys: str) -> DataFrame:
    rows = of_snapshot(openings_fact, month).where(F.col("data_inicio_atividade").isNotNull())
    return rows.groupBy(*keys, F.year("data_inicio_atividade").alias("ano")).agg(
        F.sum("quantidade_empresas_abertas").cast("bigint").alias("openings")
    )


def peak_opening_year(openings_fact: DataFrame, month: str | None = None) -> DataFrame:
    years = _openings_per_year(openings_fact, month)
    return years.orderBy(F.desc("openings"), F.asc("ano")).limit(1).select(F.col("ano").cast("int"), "openings")


def peak_year_leaders(
    openings_fact: DataFrame, dim: str = "uf", k: int = 3, month: str | None = None
) -> DataFrame:
    _check_dim(dim, ["uf", "codigo_cnae_primario"])
    if month is None:
        month = latest_value(openings_fact, "referencia")
    peak = peak_opening_year(openings_fact, month).select(F.col("ano").alias("_peak"))
    rows = of_snapshot(openings_fact, month).withColumn("_year", F.year("data_inicio_atividade"))
    in_peak = rows.join(F.broadcast(peak), F.col("_year") == F.col("_peak"))
    sums = in_peak.groupBy("_peak", F.col(dim).cast("string").alias("dim_value")).agg(
        F.sum("quantidade_empresas_abertas").cast("bigint").alias("openings")
    )
    top = _ranked(sums, [F.desc("openings"), F.asc_nulls_last("dim_value")], k)
    return top.select(F.col("_peak").cast("int").alias("ano"), "rank", "dim_value", "openings")


def openings_yoy_by_state(openings_fact: DataFrame, month: str | None = None) -> DataFrame:
    years = _openings_per_year(openings_fact, month, "uf")
    # Per state the window holds one row per opening year, a bounded count.
    w = Window.partitionBy("uf").orderBy("ano").rangeBetween(-1, -1)
    prev = F.coalesce(F.sum("openings").over(w), F.lit(0)).cast("bigint")
    return years.select(
        "uf", F.col("ano").cast("int"), "openings", prev.alias("previous_openings")
    ).withColumn("change", F.col("openings") - F.col("previous_openings"))


def join_calendar(
    fact: DataFrame,
    calendar: DataFrame,
    date_column: str,
    attributes: list[str] = ("Ano", "Trimestre", "Mes", "Ano_Mes", "Nome_Mes_Completo"),
) -> DataFrame:
    """Fact rows with calendar attributes of one of their dates (NULL outside the calendar).

    The calendar is bounded by its date span (tens of thousands of rows), so
    it is broadcast and the fact is never shuffled.
    """
    cal = calendar.select(F.col("Date").alias("_date"), *attributes)
    return fact.join(F.broadcast(cal), F.col(date_column) == F.col("_date"), "left").drop("_date")


def openings_with_calendar(openings_fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Openings rows with calendar attributes of their opening date."""
    return join_calendar(openings_fact, calendar, "data_inicio_atividade")


# labels ---------------------------------------------------------------------


def _label(df: DataFrame, dim: DataFrame, code: str, description: str, on: str, alias: str | None = None,
           small: bool = False) -> DataFrame:
    lab = dim.select(F.col(code).alias("_code"), F.col(description).alias(alias or description))
    if small:
        lab = F.broadcast(lab)
    return df.join(lab, F.col(on) == F.col("_code"), "left").drop("_code")


def labelled_status_fact(status_fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    out = _label(status_fact, dims["cnaes"], "codigo_cnae", "descricao_cnae", "codigo_cnae_primario")
    out = _label(out, dims["natureza_juridica"], "codigo_natureza_juridica", "descricao_natureza_juridica",
                 "codigo_natureza_juridica")
    out = _label(out, dims["porte_empresa"], "codigo_porte_empresa", "descricao_porte_empresa",
                 "codigo_porte_empresa", small=True)
    out = _label(out, dims["municipios"], "codigo_municipio", "descricao_municipio", "codigo_municipio")
    return out.select(
        "referencia", "codigo_cnae_primario", "descricao_cnae", "codigo_natureza_juridica",
        "descricao_natureza_juridica", "codigo_porte_empresa", "descricao_porte_empresa", "uf",
        "codigo_municipio", "descricao_municipio", *[m for _, m in schemas.STATUS_MEASURES],
    )


def labelled_moves_fact(moves_fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    out = _label(moves_fact, dims["municipios"], "codigo_municipio", "descricao_municipio",
                 "codigo_municipio_origem", "descricao_municipio_origem")
    out = _label(out, dims["municipios"], "codigo_municipio", "descricao_municipio",
                 "codigo_municipio_destino", "descricao_municipio_destino")
    out = _label(out, dims["cnaes"], "codigo_cnae", "descricao_cnae", "codigo_cnae_primario")
    out = _label(out, dims["situacao_cadastral"], "codigo_situacao_cadastral", "descricao_situacao_cadastral",
                 "codigo_situacao_cadastral", small=True)
    out = _label(out, dims["natureza_juridica"], "codigo_natureza_juridica", "descricao_natureza_juridica",
                 "codigo_natureza_juridica")
    out = _label(out, dims["porte_empresa"], "codigo_porte_empresa", "descricao_porte_empresa",
                 "codigo_porte_empresa", small=True)
    out = _label(out, dims["tipo_mudanca"], "codigo_tipo_mudanca", "descricao_tipo_mudanca",
                 "codigo_tipo_mudanca", small=True)
    return out.select(
        "referencia_origem", "referencia_destino", "codigo_cnae_primario", "descricao_cnae",
        "codigo_situacao_cadastral", "descricao_situacao_cadastral", "codigo_natureza_juridica",
        "descricao_natureza_juridica", "codigo_porte_empresa", "descricao_porte_empresa", "uf_origem",
        "codigo_municipio_origem", "descricao_municipio_origem", "uf_destino", "codigo_municipio_destino",
        "descricao_municipio_destino", "codigo_tipo_mudanca", "descricao_tipo_mudanca", "quantidade_mudancas",
    )
