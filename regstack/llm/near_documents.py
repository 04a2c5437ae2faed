"""Near-duplicate documents by bottom-k sketches of their word shingles.

Every document keeps the k smallest hashes of its shingles: a sketch from one
hash function. Inverted lists of the retained values say which documents to
compare, the overlap of two sketches estimates their similarity, and an exact
comparison of the full shingle sets decides.

Lists are looked up for a document's rarest retained values only, and for so
many of them that two sketches with enough in common must meet. A passage
that countless unrelated documents quote therefore brings none of them
together.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regstack.llm import compare, graph, words
from regstack.operators.joins import may_be_listed
from regstack.sources.tables import checkpoint_dir

SHINGLE_WORDS = 5
SIMILARITY = 0.75
SKETCH = 64
#: Least estimate that goes on to the exact comparison: more than four standard
#: errors of a SKETCH-sized estimate below SIMILARITY.
ESTIMATE = 0.52
#: Sketches, and full-set shingles, compared in one block.
BLOCK_SKETCHES = 2_000
BLOCK_SHINGLES = 400_000


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Each text's set of SHINGLE_WORDS-word shingles, hashed and sorted."""
    return words.word_shingles(*words.hash_words(texts, words.NOT_SPACE), SHINGLE_WORDS)


def sketch(documents: DataFrame) -> DataFrame:
    """Per document: doc_id, n_shingles, set_key (equal for equal sets, null for empty ones) and sketch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.in_parts(batches):
            sets = shingle_sets(batch["text"])
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s, digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                    pa.array([s[:SKETCH].view(np.int64) for s in sets], pa.list_(pa.int64())),
                ],
                ["doc_id", "n_shingles", "set_key", "sketch"],
            )

    schema = "doc_id bigint, n_shingles bigint, set_key binary, sketch array<bigint>"
    return documents.select("doc_id", "text").mapInArrow(run, schema)


def inverted_lists(sketches: DataFrame) -> DataFrame:
    """Rows (group, id): the documents that look up each retained value.

    Two sketches that share at least ESTIMATE of their values share one of
    the rarest of either, counted up to what may differ. Values that no other
    document retains come first in that order and need no list.
    """
    values = sketches.select("id", F.size("sketch").alias("kept"), F.explode("sketch").alias("value"))
    shared = values.groupBy("value").agg(F.count("*").alias("n")).where("n > 1").checkpoint()
    known = may_be_listed(values, "value", shared).join(shared, "value")
    ranked = known.groupBy("id", "kept").agg(F.sort_array(F.collect_list(F.struct("n", "value"))).alias("known"))
    looked_up = F.col("kept") - F.ceil(F.col("kept") * F.lit(ESTIMATE)) + 1 - (F.col("kept") - F.size("known"))
    lists = ranked.select("id", F.explode(F.slice("known", F.lit(1), F.greatest(looked_up, F.lit(0)).cast("int"))).alias("v"))
    return lists.select(F.col("v.value").alias("group"), "id")


def link_by_estimate(contents: pa.Array, sides: np.ndarray, links: compare.Links) -> None:
    """Join sketches whose estimated similarity, from the k smallest values of their union, reaches ESTIMATE."""
    n = len(contents)
    lengths = np.diff(contents.offsets.to_numpy())
    table = np.full((n, SKETCH), np.iinfo(np.uint64).max, np.uint64)
    table[np.arange(SKETCH) < lengths[:, None]] = contents.flatten().to_numpy().view(np.uint64)
    two = bool(sides.any()) and not bool(sides.all())
    place = np.arange(1, SKETCH + 1)
    for i in range(n):
        if two and sides[i]:
            continue
        rest = np.flatnonzero(sides == 1) if two else np.arange(i + 1, n)
        rest = rest[links.root[rest] != links.root[i]]
        if not len(rest):
            continue
        own, others = table[i, : lengths[i]], table[rest]
        smaller = np.searchsorted(own, others, "right")
        common = (smaller > 0) & (own[np.maximum(smaller, 1) - 1] == others) & (np.arange(SKETCH) < lengths[rest][:, None])
        rank = place + smaller - np.cumsum(common, axis=1)
        union = np.minimum(SKETCH, lengths[rest] + lengths[i] - common.sum(axis=1))
        close = (common & (rank <= SKETCH)).sum(axis=1) >= math.floor(ESTIMATE * 1000) / 1000 * union
        if close.any():
            links.join(i, rest[close])


def link_exactly(sets: list[np.ndarray], sides: np.ndarray, links: compare.Links) -> None:
    """Join documents whose full shingle sets are similar enough."""
    compare.link_similar_sets(sets, sides, links, SIMILARITY)


def near_duplicates(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    `documents` needs doc_id and text; other columns are ignored. Documents
    with a Jaccard similarity of SIMILARITY or more are linked, component_id
    is the smallest doc_id reachable over links, and the document that
    carries it is kept. Null, empty and wordless texts have no shingles and
    link with nothing. Rows that repeat a doc_id are one document to link
    with, and each gets its row. A null doc_id stays alone: its component is
    null and it is kept.
    """
    checkpoint_dir(documents.sparkSession)
    found = sketch(documents).checkpoint()
    named = found.where("doc_id is not null and set_key is not null")
    sets = named.groupBy("set_key").agg(F.min("doc_id").alias("id"), F.first("sketch").alias("sketch"))
    sets = sets.checkpoint()
    copies = named.select("set_key", "doc_id").join(sets.select("set_key", "id"), "set_key").where("doc_id != id")

    sketches = sets.select("id", "sketch")
    lists = compare.distinct_groups(inverted_lists(sketches).checkpoint())
    members = lists.join(sketches, "id").withColumn("weight", F.lit(1))
    estimated = compare.linked_members(members, "sketch", BLOCK_SKETCHES, lambda sketches: sketches, link_by_estimate)
    clusters = graph.components(estimated, "a", "b").withColumnRenamed("id", "doc_id").checkpoint()

    texts = may_be_listed(documents.select("doc_id", "text"), "doc_id", clusters).join(clusters, "doc_id")
    members = texts.select(
        F.col("component").alias("group"),
        F.col("doc_id").alias("id"),
        (F.length("text") / 6 + 1).alias("weight"),
        "text",
    )
    links = compare.linked_members(members, "text", BLOCK_SHINGLES, shingle_sets, link_exactly)
    classes = graph.components(links.union(copies.select("doc_id", "id")), "a", "b")

    component = F.coalesce("component", "doc_id")
    joined = found.select("doc_id", "n_shingles").join(classes.withColumnRenamed("id", "doc_id"), "doc_id", "left")
    return joined.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """The documents with one of each group of near duplicates left, columns unchanged.

    A doc_id that occurs in several rows keeps all of them if it is kept.
    """
    dropped = near_duplicates(documents).where("not kept").select(F.col("doc_id").alias("_dropped")).distinct()
    return documents.join(dropped, documents["doc_id"] == dropped["_dropped"], "left_anti")
