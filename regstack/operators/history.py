"""Snapshot-stack analytics: pairs of snapshots, transitions and histories.

Snapshots are a stack of full monthly dumps. Comparisons pair each
establishment key across snapshots with equi-joins on the key; per-key
windows only ever see one row per snapshot (duplicates are collapsed first),
so their size is bounded by the number of months, never by the data.

The list of delivered months is tiny (one entry per month of history) and is
turned into literal maps, so "the previous delivered snapshot" is a column
expression rather than a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regstack import schemas
from regstack.functions import next_month, previous_month

KEY = schemas.ESTABLISHMENT_KEY


def references(df: DataFrame, column: str = "reference") -> list[str]:
    """Delivered snapshot months in ascending order (one small list)."""
    return sorted(r[0] for r in df.select(column).distinct().collect() if r[0] is not None)


def _lookup(mapping: dict[str, str], c: Column) -> Column:
    if not mapping:
        return F.lit(None).cast("string")
    return F.element_at(F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv]), c)


def previous_delivered(refs: list[str], c: Column) -> Column:
    """The nearest earlier delivered snapshot of `c`, NULL for the first."""
    return _lookup({b: a for a, b in zip(refs, refs[1:])}, c)


def next_delivered(refs: list[str], c: Column) -> Column:
    return _lookup({a: b for a, b in zip(refs, refs[1:])}, c)


def snapshot_pairs(bronze_establishments: DataFrame) -> DataFrame:
    """Each snapshot with its previous calendar month and whether that month was delivered."""
    refs = bronze_establishments.select("reference").distinct()
    pairs = refs.select("reference", previous_month("reference").alias("previous_reference"))
    present = refs.select(F.col("reference").alias("previous_reference"), F.lit(True).alias("previous_present"))
    return pairs.join(present, "previous_reference", "left").select(
        "reference", "previous_reference", F.coalesce("previous_present", F.lit(False)).alias("previous_present")
    )


def status_transitions(establishments: DataFrame) -> DataFrame:
    """Status in each snapshot against status in the previous calendar month, pairs counted."""
    pos = establishments.groupBy(*KEY, "reference", "codigo_situacao_cadastral").agg(F.count(F.lit(1)).alias("_n"))
    o = pos.select(
        *KEY,
        F.col("reference").alias("referencia_origem"),
        next_month("reference").alias("referencia_destino"),
        F.col("codigo_situacao_cadastral").alias("status_origem"),
        F.col("_n").alias("_no"),
    )
    d = pos.select(
        *KEY,
        F.col("reference").alias("referencia_destino"),
        F.col("codigo_situacao_cadastral").alias("status_destino"),
        F.col("_n").alias("_nd"),
    )
    return (
        o.join(d, [*KEY, "referencia_destino"])
        .groupBy("referencia_origem", "referencia_destino", "status_origem", "status_destino")
        .agg(F.sum(F.col("_no") * F.col("_nd")).cast("bigint").alias("establishments"))
    )


def new_and_missing(establishments: DataFrame) -> DataFrame:
    """Per consecutive delivered snapshots, keys that appeared and keys that vanished.

    Each key's present snapshots are ordered in a window (one row per
    snapshot, so a bounded window); a key is new in D when its previous
    presence is not D's previous delivered snapshot, and missing after P when
    its next presence is not P's next delivered snapshot. Returning later
    means a presence after that next snapshot exists.
    """
    keys = establishments.select(*KEY, "reference").distinct()
    refs = references(keys)
    w = Window.partitionBy(*KEY).orderBy("reference")
    ref = F.col("reference")
    prev_ref, next_ref = previous_delivered(refs, ref), next_delivered(refs, ref)
    seen = keys.select(
        "reference",
        prev_ref.alias("_p"),
        next_ref.alias("_d"),
        F.lag("reference").over(w).alias("_before"),
        F.lead("reference").over(w).alias("_after"),
    )
    new = seen.where(F.col("_p").isNotNull() & ~F.coalesce(F.col("_before") == F.col("_p"), F.lit(False))).select(
        F.col("_p").alias("referencia_anterior"),
        F.col("reference").alias("referencia"),
        F.lit("new").alias("change"),
        F.lit(0).alias("_r"),
    )
    missing = seen.where(F.col("_d").isNotNull() & ~F.coalesce(F.col("_after") == F.col("_d"), F.lit(False))).select(
        F.col("reference").alias("referencia_anterior"),
        F.col("_d").alias("referencia"),
        F.lit("missing").alias("change"),
        F.col("_after").isNotNull().cast("int").alias("_r"),
    )
    counts = (
        new.unionByName(missing)
        .groupBy("referencia_anterior", "referencia", "change")
        .agg(F.count(F.lit(1)).alias("establishments"), F.sum("_r").cast("bigint").alias("returned_later"))
    )
    # Every pair reports both changes, with zeros where nothing changed.
    kinds = [(p, d, change) for p, d in zip(refs, refs[1:]) for change in ("new", "missing")]
    pairs = keys.sparkSession.createDataFrame(kinds, "referencia_anterior string, referencia string, change string")
    return F.broadcast(pairs).join(counts, pairs.columns, "left").na.fill(0, ["establishments", "returned_later"])


def _one_row_per_snapshot(establishments: DataFrame, attrs: list[str]) -> DataFrame:
    """One row per key and snapshot; where copies differ the smallest version stands."""
    return (
        establishments.groupBy(*KEY, "reference")
        .agg(F.min(F.struct(*attrs)).alias("_v"))
        .select(*KEY, "reference", *[F.col(f"_v.{a}").alias(a) for a in attrs])
    )


def status_history(establishments: DataFrame) -> DataFrame:
    """Validity intervals of each key's (status, state, city), as type-2 history.

    A version is a maximal run of consecutive delivered snapshots with equal
    attributes (NULL equal to NULL); a snapshot in which the key is absent
    ends the run.
    """
    attrs = ["codigo_situacao_cadastral", "uf", "codigo_municipio"]
    rows = _one_row_per_snapshot(establishments, attrs)
    refs = references(rows)
    index = {r: i for i, r in enumerate(refs)}
    idx = F.element_at(F.create_map(*[F.lit(x) for kv in index.items() for x in kv]), F.col("reference"))
    w = Window.partitionBy(*KEY).orderBy("reference")
    same = F.lit(True)
    for a in attrs:
        same = same & F.col(a).eqNullSafe(F.lag(a).over(w))
    starts = rows.withColumn("_i", idx).withColumn(
        "_start", F.when(same & (F.lag("_i").over(w) == F.col("_i") - 1), 0).otherwise(1)
    )
    runs = starts.withColumn("_run", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    latest = refs[-1] if refs else None
    return runs.groupBy(*KEY, "_run", *attrs).agg(
        F.min("reference").alias("valid_from"), F.max("reference").alias("valid_to")
    ).select(*KEY, "valid_from", "valid_to", *attrs, (F.col("valid_to") == F.lit(latest)).alias("is_current"))


def late_arrivals(establishments: DataFrame) -> DataFrame:
    """Keys first delivered after the first snapshot whose month covers their opening date."""
    firsts = establishments.groupBy(*KEY).agg(
        F.min(F.struct("reference", "data_inicio_atividade")).alias("_f")
    ).select(*KEY, F.col("_f.reference").alias("first_reference"), F.col("_f.data_inicio_atividade").alias("data_inicio_atividade"))
    refs = references(establishments)
    if not refs:
        return firsts.where(F.lit(False)).select(*KEY, "data_inicio_atividade", F.lit(None).cast("string").alias("expected_reference"), "first_reference")
    opened = F.date_format("data_inicio_atividade", "yyyy-MM")
    # The first delivered month at or after the opening month (refs are sorted).
    expected = F.try_element_at(F.filter(F.array(*[F.lit(r) for r in refs]), lambda r: r >= opened), F.lit(1))
    out = firsts.where(F.col("data_inicio_atividade").isNotNull() & (opened >= F.lit(refs[0]))).withColumn(
        "expected_reference", expected
    )
    return out.where(F.col("first_reference") > F.col("expected_reference")).select(
        *KEY, "data_inicio_atividade", "expected_reference", "first_reference"
    )


def relocation_chains(establishments: DataFrame, min_changes: int = 2) -> DataFrame:
    """Keys whose state or city changed at least `min_changes` times, with their city sequence."""
    rows = _one_row_per_snapshot(establishments, ["uf", "codigo_municipio"])
    w = Window.partitionBy(*KEY).orderBy("reference")
    changed = (F.col("uf") != F.lag("uf").over(w)) | (F.col("codigo_municipio") != F.lag("codigo_municipio").over(w))
    flagged = rows.withColumn("_change", F.coalesce(changed, F.lit(False))).withColumn(
        "_first", F.row_number().over(w) == 1
    )
    steps = flagged.where(F.col("_change") | F.col("_first"))
    chains = steps.groupBy(*KEY).agg(
        F.count_if("_change").cast("int").alias("changes"),
        F.array_sort(F.collect_list(F.struct("reference", "codigo_municipio"))).alias("_steps"),
    )
    return chains.where(F.col("changes") >= min_changes).select(
        *KEY, "changes", F.transform("_steps", lambda s: s["codigo_municipio"]).alias("cities")
    )


CURRENT_ATTRS = ["codigo_situacao_cadastral", "uf", "codigo_municipio", "codigo_cnae_primario", "data_inicio_atividade"]


def snapshot_state(establishments: DataFrame, reference: str) -> DataFrame:
    """One row per key of one snapshot, in the current-table layout."""
    rows = establishments.where(F.col("reference") == reference)
    return rows.groupBy(*KEY).agg(F.min(F.struct(*CURRENT_ATTRS)).alias("_v")).select(
        *KEY,
        *[F.col(f"_v.{a}").alias(a) for a in CURRENT_ATTRS],
        F.lit(reference).alias("first_reference"),
        F.lit(reference).alias("last_reference"),
    )


def merge_current(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Upsert one snapshot's keys into the current table.

    Newer or equal snapshots overwrite attributes, older ones only move
    `first_reference` back, so merging a snapshot twice, or out of order,
    changes nothing.
    """
    if current is None:
        return incoming
    cur = current.select(*KEY, F.struct(*CURRENT_ATTRS, "first_reference", "last_reference").alias("_c"))
    inc = incoming.select(*KEY, F.struct(*CURRENT_ATTRS, "first_reference", "last_reference").alias("_n"))
    j = cur.join(inc, KEY, "full")
    take_new = F.col("_c").isNull() | (F.col("_n").isNotNull() & (F.col("_n.last_reference") >= F.col("_c.last_reference")))
    chosen = F.when(take_new, F.col("_n")).otherwise(F.col("_c"))
    first = F.least(F.col("_c.first_reference"), F.col("_n.first_reference"))
    return j.select(
        *KEY,
        *[chosen[a].alias(a) for a in CURRENT_ATTRS],
        first.alias("first_reference"),
        chosen["last_reference"].alias("last_reference"),
    )


def company_size_transitions(companies: DataFrame) -> DataFrame:
    """Distinct company roots per (size before, size after) between consecutive delivered snapshots.

    Sizes compare as delivered, NULL being a value; a root whose copies
    disagree within a snapshot counts under each of its sizes. Roots absent
    from either snapshot are not paired.
    """
    sizes = companies.select("cnpj_basico", "reference", "codigo_porte_empresa").distinct()
    refs = references(sizes)
    before = sizes.select(
        "cnpj_basico",
        F.col("reference").alias("referencia_anterior"),
        next_delivered(refs, F.col("reference")).alias("referencia"),
        F.col("codigo_porte_empresa").alias("porte_anterior"),
    ).where(F.col("referencia").isNotNull())
    after = sizes.select("cnpj_basico", "reference", F.col("codigo_porte_empresa").alias("porte")).withColumnRenamed(
        "reference", "referencia"
    )
    return (
        before.join(after, ["cnpj_basico", "referencia"])
        .groupBy("referencia_anterior", "referencia", "porte_anterior", "porte")
        # Both sides hold one row per (root, snapshot, size), so rows are distinct roots.
        .agg(F.count(F.lit(1)).alias("companies"))
    )
