"""Names for columns that an operator adds for a while."""

from __future__ import annotations

from pyspark.sql import DataFrame


def unused(rows: DataFrame, name: str) -> str:
    """`name`, with underscores before it until `rows` has no such column in any case."""
    taken = {column.lower() for column in rows.columns}
    while name.lower() in taken:
        name = "_" + name
    return name
