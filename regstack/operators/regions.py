"""States and cities compared by the activities of their establishments."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regstack import schemas

#: Cities compared in one task with as many others.
BLOCK = 256


def growth_decomposition(status_fact: DataFrame, before: str | None, after: str | None) -> DataFrame:
    """Each state's change in active establishments, split into national trend, activity mix and the state's own part.

    This is a shift-share analysis between two snapshots. The three parts add
    up to the change.
    """

    def active(month: str | None) -> F.Column:
        return F.sum(F.when(F.col("referencia") == month, F.col("quantidade_empresas_ativas")).otherwise(0))

    cells = status_fact.where(F.col("referencia").isin(before, after)).groupBy("uf", "codigo_cnae_primario")
    cells = cells.agg(active(before).alias("a"), active(after).alias("b"))
    # Where nothing was active before, the growth is only ever multiplied by zero.
    overall = cells.agg(F.coalesce(F.try_divide(F.sum("b"), F.sum("a")), F.lit(0.0))).scalar()
    by_activity = Window.partitionBy("codigo_cnae_primario")  # a row for each state
    own = F.coalesce(F.try_divide(F.sum("b").over(by_activity), F.sum("a").over(by_activity)), F.lit(0.0))
    cells = cells.withColumn("own", own).withColumn("overall", overall)
    a, b = F.col("a"), F.col("b")
    return cells.groupBy("uf").agg(
        F.sum(a).alias("active_before"),
        F.sum(b).alias("active_after"),
        F.sum(b - a).alias("change"),
        F.sum(a * (F.col("overall") - 1)).alias("national"),
        F.sum(a * (F.col("own") - F.col("overall"))).alias("mix"),
        F.sum(b - a * F.col("own")).alias("local"),
    )


def _overlap(own: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Overlap of one profile of counts with others, in thousand-millionths, rounded half up without any error."""
    total, totals = own.sum(), others.sum(axis=1)
    whole = total * totals
    left, found = np.minimum(own * totals[:, None], others * total).sum(axis=1), 0
    for step in (10_000, 10_000, 10):  # long division, which keeps numbers within 64 bits
        digits, left = np.divmod(left * step, whole)
        found = found * step + digits
    return found + (2 * left >= whole)


def peer_cities(establishments: DataFrame, cities: DataFrame, k: int = 5) -> DataFrame:
    """For each city, the `k` cities whose active establishments are spread over activities most alike.

    The overlap is the sum over activities of the smaller of both shares.
    Cities are dealt into blocks, and every two blocks meet in a task, which
    returns the best `k` of each city only.
    """
    active = establishments.where("codigo_situacao_cadastral = '02' and codigo_municipio is not null and codigo_cnae_primario is not null")
    counts = active.select("codigo_municipio", "codigo_cnae_primario", *schemas.ESTABLISHMENT_KEY).distinct()
    counts = counts.groupBy("codigo_municipio", "codigo_cnae_primario").agg(F.count("*").alias("n"))
    profiles = counts.groupBy("codigo_municipio").agg(F.collect_list("codigo_cnae_primario").alias("activities"), F.collect_list("n").alias("counts"))
    blocks = active.agg(F.ceil(F.count_distinct("codigo_municipio") / BLOCK).cast("int")).first()[0]
    block, other = F.pmod(F.xxhash64("codigo_municipio"), F.lit(max(blocks, 1))).cast("int"), F.col("other")
    dealt = profiles.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(max(blocks, 1) - 1))))
    dealt = dealt.select(
        F.least("block", other).alias("low"), F.greatest("block", other).alias("high"),
        (F.col("block") > other).alias("second"), "codigo_municipio", "activities", "counts",
    )

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("codigo_municipio").combine_chunks()
        codes, second = np.array(table["codigo_municipio"].to_pylist(), object), table["second"].to_numpy()
        listed = table["activities"].combine_chunks()
        activity = listed.flatten().dictionary_encode()
        made = np.zeros((len(codes), len(activity.dictionary)), np.int64)
        owner = np.repeat(np.arange(len(codes)), np.diff(listed.offsets.to_numpy()))
        made[owner, activity.indices.to_numpy()] = table["counts"].combine_chunks().flatten().to_numpy()
        within = table["low"][0].as_py() == table["high"][0].as_py()
        rows, columns = np.flatnonzero(~second), np.flatnonzero(second | within)
        found = np.array([_overlap(made[i], made[columns]) for i in rows], np.int64).reshape(len(rows), len(columns))
        if within:
            np.fill_diagonal(found, 0)
        parts = [(rows, columns, found)] if within else [(rows, columns, found), (columns, rows, found.T)]
        best = []
        for cities, others, overlap in parts:
            order = np.argsort(-overlap, axis=1, kind="stable")[:, :k]
            city = np.repeat(cities, order.shape[1])
            best.append((codes[city], codes[others[order.ravel()]], np.take_along_axis(overlap, order, axis=1).ravel()))
        city, peer, overlap = (np.concatenate(c) for c in zip(*best, strict=True))
        return pa.table({"codigo_municipio": pa.array(city, pa.string()), "peer_codigo_municipio": pa.array(peer, pa.string()), "overlap": overlap}).filter(pa.array(overlap > 0))

    best = dealt.groupBy("low", "high").applyInArrow(compare, "codigo_municipio string, peer_codigo_municipio string, overlap bigint")
    nearest = Window.partitionBy("codigo_municipio").orderBy(F.desc("overlap"), "peer_codigo_municipio")
    best = best.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
    for side in ("", "peer_"):
        names = cities.select(F.col("codigo_municipio").alias(f"{side}codigo_municipio"), F.col("descricao_municipio").alias(f"{side}descricao_municipio"))
        best = best.join(names, f"{side}codigo_municipio", "left")
    return best.select(
        "codigo_municipio", "descricao_municipio", "rank", "peer_codigo_municipio", "peer_descricao_municipio",
        (F.col("overlap") / 1e9).alias("overlap"),
    )
