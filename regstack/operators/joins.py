"""Join helpers: let the planner see how large a derived side is, and leave out rows before a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regstack.sources.tables import run_workspace

#: Bits of the bitmap that `may_be_listed` broadcasts: 2 MB in at most 262,144 rows.
BITS = 1 << 24


def stored(df: DataFrame) -> DataFrame:
    """`df` written once under the session's warehouse and read back.

    All joins with it share one computation, and the planner knows its size in
    bytes: it broadcasts or shuffles by the session's own threshold, which it
    can't do well for the estimated size of an aggregate.
    """
    path = run_workspace(df.sparkSession, "regstack/derived")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def may_be_listed(rows: DataFrame, key: str, listed: DataFrame) -> DataFrame:
    """Rows whose key may occur in `listed` (same column), so that a join need not shuffle the others.

    The listed keys are hashed into a bitmap of fixed size, which is broadcast
    however long the list is. Keys that share a bit with a listed one pass
    too, so the exact join still has to follow.
    """
    place = F.pmod(F.xxhash64(key), F.lit(BITS)).cast("int")
    places = listed.select((place / 64).cast("int").alias("_word"), (place % 64).alias("_bit"))
    bitmap = places.groupBy("_word").agg(F.expr("bit_or(shiftleft(1L, _bit))").alias("_bits"))
    hit = F.call_function("shiftright", F.col("_bits"), place % 64).bitwiseAND(F.lit(1)) == 1
    return rows.join(F.broadcast(bitmap), ((place / 64).cast("int") == F.col("_word")) & hit, "left_semi")
