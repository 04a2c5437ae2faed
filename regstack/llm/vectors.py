"""Near-duplicate embeddings by an epsilon grid order join.

Vectors are sorted by the grid cells they fall into on the leading principal
axes, with cells as wide as two linked vectors may be apart. The sorted
sequence is cut into intervals. Two intervals are joined by halving them again
and again, and skipped wherever their bounds lie too far apart.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regstack.llm import compare, graph
from regstack.sources.tables import checkpoint_dir

SIMILARITY = 0.95
#: Principal axes that order and bound the vectors.
AXES = 6
#: Vectors in one interval, and in the smallest halves that are still compared as a whole.
INTERVAL, LEAF = 4_096, 512
#: Intervals of each side that meet in one task, if there are many.
TOGETHER = 8


def _unit_rows(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of length 1, in double precision."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _usable(column: str) -> F.Column:
    """Neither null, empty nor zero, and all components finite numbers."""
    finite = F.forall(column, lambda x: F.coalesce((F.abs(x) < float("inf")) & ~F.isnan(x), F.lit(False)))
    return F.coalesce(finite & F.exists(column, lambda x: x != 0), F.lit(False))


def principal_axes(vectors: DataFrame) -> np.ndarray:
    """The leading principal axes of the unit vectors, as columns, from sums over all rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                rows = _unit_rows(batch["vector"])
                rows = np.append(rows, np.ones((len(rows), 1)), axis=1)
                total = rows.T @ rows + (0 if total is None else total)
        sums = [] if total is None else [total.ravel()]
        yield pa.RecordBatch.from_arrays([pa.array(sums, pa.list_(pa.float64()))], ["sums"])

    parts = vectors.select("vector").mapInArrow(run, "sums array<double>")
    summed = parts.select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col").alias("x")).orderBy("pos").collect()
    size = math.isqrt(len(summed))
    sums = np.array([row.x for row in summed]).reshape(size, size)
    n, mean = sums[-1, -1], sums[-1, :-1] / sums[-1, -1]
    return np.linalg.eigh(sums[:-1, :-1] / n - np.outer(mean, mean))[1][:, ::-1][:, :AXES]


def grid_order(vectors: DataFrame, axes: np.ndarray, width: float) -> DataFrame:
    """Intervals of the vectors in grid order: ids, weights, unit vectors and the bounds on each axis."""

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.floor(_unit_rows(batch["vector"]) @ axes / width).astype(np.int32) if batch.num_rows else []
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(found), pa.list_(pa.int32()))], [*batch.schema.names, "cell"])

    def intervals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list[pa.RecordBatch] = []
        for batch in chain(batches, [None]):
            if batch is not None:
                rest.append(batch)
                if sum(b.num_rows for b in rest) < INTERVAL:
                    continue
            table = pa.Table.from_batches(rest).combine_chunks() if rest else None
            n = table.num_rows if table is not None else 0
            full = n if batch is None else n - n % INTERVAL
            made = []
            for at in range(0, full, INTERVAL):
                part = table.slice(at, min(INTERVAL, full - at))
                rows = _unit_rows(part["vector"].combine_chunks())
                places = rows @ axes
                made.append((part["id"].to_numpy().tobytes(), part["weight"].to_numpy().tobytes(), rows.tobytes(), places.min(axis=0), places.max(axis=0)))
            rest = table.slice(full).to_batches() if n > full else []
            kinds = [pa.binary()] * 3 + [pa.list_(pa.float64())] * 2
            columns = zip(*made, strict=True) if made else ([] for _ in kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["ids", "weights", "rows", "low", "high"])

    placed = vectors.select("id", "weight", "vector").mapInArrow(cells, "id bigint, weight bigint, vector array<double>, cell array<int>")
    # The id splits cells that hold many vectors.
    ordered = placed.orderBy("cell", "id").select("id", "weight", "vector")
    made = ordered.mapInArrow(intervals, "ids binary, weights binary, rows binary, low array<double>, high array<double>")
    return made.withColumn("interval", F.monotonically_increasing_id())


def _join(a: np.ndarray, b: np.ndarray, places: tuple[np.ndarray, np.ndarray], width: float, same: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Linked pairs of rows of two intervals, by recursion into their halves."""
    stack = [(0, len(a), 0, len(b))]
    while stack:
        i, j, k, m = stack.pop()
        if i == j or k == m or same and k < i:
            continue
        p, q = places[0][i:j], places[1][k:m]
        gap = np.maximum(0, np.maximum(p.min(axis=0) - q.max(axis=0), q.min(axis=0) - p.max(axis=0)))
        if gap @ gap > width * width:
            continue
        if max(j - i, m - k) > LEAF:
            half, other = (i + j) // 2, (k + m) // 2
            stack += [(i, half, k, other), (half, j, other, m), (i, half, other, m), (half, j, k, other)]
            continue
        left, right = np.nonzero(a[i:j] @ b[k:m].T >= SIMILARITY)
        if same and i == k:
            left, right = left[left < right], right[left < right]
        yield left + i, right + k


def join_intervals(intervals: DataFrame, axes: np.ndarray, width: float) -> DataFrame:
    """Rows (id, links, root): the weight of the vectors linked with id, and one id of its component, per pair of intervals.

    Every two intervals whose bounds allow it meet in a product of the stored
    table with itself. Its tasks read their two parts from there, so nothing
    is copied to disk for each pair.
    """
    n = intervals.count()
    parts = intervals.coalesce(-(-n // max(1, min(TOGETHER, n // TOGETHER))))
    a, b = (parts.select(*[F.col(c).alias(f"{c}_{side}") for c in parts.columns]) for side in "ab")
    gaps = [
        F.greatest(F.lit(0.0), F.col("low_a")[i] - F.col("high_b")[i], F.col("low_b")[i] - F.col("high_a")[i])
        for i in range(axes.shape[1])
    ]
    near = sum((gap * gap for gap in gaps), F.lit(0.0)) <= width * width
    first, second = F.col("interval_a"), F.col("interval_b")
    # Of the two orders in which a pair meets, half of the pairs take each, which keeps all tasks busy.
    once = (first == second) | ((first < second) == ((first + second) % 2 == 0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for same, *columns in zip(*batch.columns, strict=True):
                sides = []
                for ids, weights, rows in (columns[:3], columns[3:]):
                    ids = np.frombuffer(ids.as_buffer(), np.int64)
                    sides.append((ids, np.frombuffer(weights.as_buffer(), np.int64), np.frombuffer(rows.as_buffer()).reshape(len(ids), -1)))
                yield _links(*sides, axes, width, same.as_py())

    pairs = a.join(b.hint("shuffle_replicate_nl"), near & once)
    contents = [f"{c}_{side}" for side in "ab" for c in ("ids", "weights", "rows")]
    return pairs.select((first == second).alias("same"), *contents).mapInArrow(run, "id bigint, links bigint, root bigint")


def _links(one: tuple, other: tuple, axes: np.ndarray, width: float, same: bool) -> pa.RecordBatch:
    """Link counts and components of the vectors of one pair of intervals."""
    (ids, weights, a), (more, heavier, b) = one, other
    shift = 0 if same else len(ids)
    everyone = ids if same else np.append(ids, more)
    counts, links = np.zeros(len(everyone), np.int64), compare.Links(len(everyone))
    for left, right in _join(a, b, (a @ axes, b @ axes), width, same):
        np.add.at(counts, left, heavier[right])
        np.add.at(counts, right + shift, weights[left])
        cuts = [*np.flatnonzero(np.diff(left, prepend=-1)).tolist(), len(left)]
        for begin, end in zip(cuts[:-1], cuts[1:], strict=True):
            links.join(int(left[begin]), right[begin:end] + shift)
    found = np.flatnonzero(counts)
    columns = everyone[found], counts[found], everyone[links.root[found]]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["id", "links", "root"])


def near_duplicate_vectors(embeddings: DataFrame) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id and kept.

    `embeddings` needs vec_id and embedding; other columns are ignored. Two
    vectors are linked at a cosine of SIMILARITY or more. component_id is the
    smallest vec_id reachable over links, and the vector that carries it is
    kept. Equal vectors are compared once and all counted. Vectors that are
    null, zero or hold a null or non-finite component link with nothing, as
    do rows without a vec_id, whose component is null. Vectors of different
    lengths raise an error.
    """
    checkpoint_dir(embeddings.sparkSession)
    rows = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    usable = rows.where(F.col("vec_id").isNotNull() & _usable("vector"))
    keyed = usable.withColumn("key", F.sha2(F.array_join("vector", ",").cast("binary"), 256))
    vectors = keyed.groupBy("key").agg(F.min("vec_id").alias("id"), F.count("*").alias("weight"), F.first("vector").alias("vector"))
    vectors = vectors.checkpoint()
    copies = keyed.select("key", "vec_id").join(vectors.select("key", "id", "weight"), "key").drop("key").checkpoint()
    edges = copies.select(F.col("vec_id").alias("a"), F.col("id").alias("b"))
    counts = copies.select("vec_id", "id", F.col("weight").alias("n"))
    if not vectors.isEmpty():
        axes, width = principal_axes(vectors), math.sqrt(2 - 2 * SIMILARITY) + 1e-9
        found = join_intervals(grid_order(vectors, axes, width).checkpoint(), axes, width).checkpoint()
        edges = edges.union(found.select("id", "root"))
        more = found.groupBy("id").agg(F.sum("links").alias("links"))
        counts = counts.join(more, "id", "left").withColumn("n", F.col("n") + F.coalesce("links", F.lit(0)))
    counts = counts.groupBy("vec_id").agg((F.max("n") - 1).alias("n_links"))
    classes = graph.components(edges, "a", "b").withColumnRenamed("id", "vec_id")
    joined = rows.select("vec_id").join(counts, "vec_id", "left").join(classes, "vec_id", "left")
    component = F.coalesce("component", "vec_id")
    return joined.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"),
    )
