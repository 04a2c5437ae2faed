"""Connected components of large graphs by repeated star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regstack.llm.storage import stored


def _hang_on_smallest_neighbour(edges: DataFrame) -> DataFrame:
    """Every larger neighbour of a node moves to the node's smallest neighbour, or to the node itself."""
    both = edges.select(F.col("low").alias("node"), F.col("high").alias("next")).union(edges.select("high", "low"))
    smallest = both.groupBy("node").agg(F.min("next").alias("next"))
    smallest = smallest.select(F.col("node").alias("low"), F.least("node", "next").alias("to"))
    return edges.join(smallest, "low").select("high", F.col("to").alias("low"))


def _join_smaller_neighbours(edges: DataFrame) -> DataFrame:
    """A node and its smaller neighbours all hang on the smallest of these."""
    smallest = edges.groupBy("high").agg(F.min("low").alias("to"))
    moved = edges.join(smallest, "high").where("low != to").select(F.col("low").alias("high"), F.col("to").alias("low"))
    return moved.union(smallest)


def components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """One row (id, component) for each id on an edge; component is the smallest id reachable.

    Each pass regroups narrow (high, low) pairs by key and takes minima, so a
    node with any number of neighbours never has to fit into one task. Passes
    are checkpointed; their number grows with the logarithm of the diameter.
    Edges with a null end are ignored.
    """
    a, b = F.col(left), F.col(right)
    edges = stored(edges.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct())
    state = None
    while True:
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if found == state or not found[0]:
            break
        state = found
        edges = stored(_join_smaller_neighbours(_hang_on_smallest_neighbour(edges)).distinct())
    return edges.select(F.col("high").alias("id"), F.col("low").alias("component")).union(
        edges.select("low", "low").distinct()
    )
