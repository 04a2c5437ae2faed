"""What changed between consecutive full dumps, one row per establishment."""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regstack import schemas
from regstack.operators.history import next_delivered, previous_delivered, references
from regstack.operators.joins import may_be_listed, stored

KEY = schemas.ESTABLISHMENT_KEY

CHANGES = T.StructType(
    [
        *schemas.all_string(["referencia_anterior", "referencia", *KEY, "change"]).fields,
        T.StructField("changed_columns", T.ArrayType(T.StringType())),
    ]
)


def _compared(establishments: DataFrame) -> list[str]:
    return sorted(c for c in establishments.columns if c not in KEY + schemas.LINEAGE)


def _all_values_differ(rows: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Columns whose set of values differs between the two sides, for keys with several versions.

    Every value is a row of its own here, so a key may have any number of versions.
    """
    values = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"row.`{c}`").cast("string").alias("value")) for c in columns])
    )
    seen = rows.select(*keys, "after", values.alias("v")).groupBy(*keys, "v.column", "v.value")
    one_sided = seen.agg(F.min("after").alias("a"), F.max("after").alias("b")).where("a = b")
    return one_sided.groupBy(*keys).agg(F.sort_array(F.collect_set("column")).alias("changed_columns"))


def change_feed(establishments: DataFrame, months: list[str] | None = None) -> DataFrame:
    """Establishments inserted, updated or deleted since the nearest earlier snapshot (all, or some months).

    A column has changed when the set of values that it takes over the rows of
    a key differs, NULL being a value, so repeated rows are no change.

    Each row serves two comparisons, with the snapshot before and the one
    after. Most establishments stay as they are, so a first aggregation tells
    by 128 bits of hashes which keys have rows that differ, and only their rows
    are compared by value. Keys with one version on each side need no more
    than these two; those whose copies disagree are looked at value by value.
    """
    refs = references(establishments)
    columns = _compared(establishments)
    keys = ["referencia", *KEY]
    sides = F.array(
        F.struct(F.when(previous_delivered(refs, F.col("reference")).isNotNull(), F.col("reference")).alias("month"), F.lit(True).alias("after")),
        F.struct(next_delivered(refs, F.col("reference")).alias("month"), F.lit(False).alias("after")),
    )

    def compared(*values: Column) -> DataFrame:
        rows = establishments.select(*KEY, *values, F.explode(sides).alias("side"))
        rows = rows.select(F.col("side.month").alias("referencia"), "side.after", *[c for c in rows.columns if c != "side"])
        return rows.where("referencia is not null" if months is None else F.col("referencia").isin(months))

    # Hashes skip nulls, so they also take in where those are.
    nulls = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in columns])
    hashes = [F.xxhash64(F.lit(i), nulls, *columns).alias(f"hash{i}") for i in range(2)]
    versions = [F.when(F.col("after") == after, F.col(f"hash{i}")) for after in (False, True) for i in range(2)]
    several = reduce(or_, [F.min(v) != F.max(v) for v in versions])
    differ = reduce(or_, [F.min(f"hash{i}") != F.max(f"hash{i}") for i in range(2)])
    kind = F.when(F.min("after"), "insert").when(~F.max("after"), "delete").when(differ, "update")
    found = compared(*hashes).groupBy(*keys).agg(kind.alias("change"), several.alias("several"))
    found = stored(found.where("change is not null"))
    one_sided = found.where("change != 'update'").drop("several").withColumn("changed_columns", F.array().cast("array<string>"))
    feed = one_sided.unionByName(_updates(compared(F.struct(*columns).alias("row")), found.where("change = 'update'"), keys, columns))
    return feed.withColumn("referencia_anterior", previous_delivered(refs, F.col("referencia"))).select(*CHANGES.fieldNames())


def _updates(rows: DataFrame, listed: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """The changed columns of the listed keys, which have rows on both sides: `several` versions or one."""
    rows = rows.withColumn("_key", F.xxhash64(*keys))
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])

    def of(listed: DataFrame) -> DataFrame:
        listed = listed.select(F.xxhash64(*keys).alias("_key"), *[F.col(k).alias(f"_{k}") for k in keys])
        return may_be_listed(rows, "_key", listed).drop("_key").join(listed, same, "left_semi")

    sides = [F.max(F.when(F.col("after") == after, F.col("row"))).alias(name) for after, name in ((False, "old"), (True, "new"))]
    differing = F.array(*[F.when(~F.col(f"old.`{c}`").eqNullSafe(F.col(f"new.`{c}`")), F.lit(c)) for c in columns])
    plain = of(listed.where("not several")).groupBy(*keys).agg(*sides).select(*keys, F.array_compact(differing).alias("changed_columns"))
    return plain.unionByName(_all_values_differ(of(listed.where("several")), keys, columns)).withColumn("change", F.lit("update"))
