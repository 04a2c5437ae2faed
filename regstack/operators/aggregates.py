"""Small operators that the facts and dimensions are built from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def derive_by_rules(df: DataFrame, rules: dict[str, Column | str]) -> DataFrame:
    """Add one column per rule, an expression or its SQL text, all in a single projection."""
    return df.select("*", *[(F.expr(r) if isinstance(r, str) else r).alias(name) for name, r in rules.items()])


def filter_changed(pairs: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """Pairs where any (before, after) column differs under plain `!=`.

    NULL on either side is never a difference, so a value appearing or
    disappearing alone does not count as a change.
    """
    changed = None
    for before, after in columns:
        c = F.col(before) != F.col(after)
        changed = c if changed is None else (changed | c)
    return pairs.where(changed)


def classify_move(uf_from: str | Column, uf_to: str | Column) -> Column:
    """1 when the state changed, otherwise 2 (only the city changed)."""
    a = F.col(uf_from) if isinstance(uf_from, str) else uf_from
    b = F.col(uf_to) if isinstance(uf_to, str) else uf_to
    return F.when(a != b, F.lit(1)).otherwise(F.lit(2))
