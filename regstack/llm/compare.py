"""Comparing the members of groups of any size, in blocks, without listing their pairs.

A group is cut into blocks of bounded weight, and every two blocks meet in a
task of their own. A task links members with a union-find structure and
returns at most one row for each member, so the output never grows with the
square of a group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Groups of up to so many members can be linked many at a time.
SMALL_GROUP = 32


def bitmap(listed: DataFrame, key: str) -> np.ndarray:
    """A bitmap of keys whose last bits are random, for `in_bitmap`: 8 bits or more for each, 8 MB at most."""
    bits = 1 << min(26, max(16, (8 * listed.count()).bit_length()))
    place = F.col(key).bitwiseAND(F.lit(bits - 1))
    rows = listed.select(F.shiftright(place, 6).alias("word"), (place % 64).alias("bit")).groupBy("word")
    found = rows.agg(F.expr("bit_or(shiftleft(1L, cast(bit as int)))").alias("bits")).toArrow()
    made = np.zeros(bits // 64, np.int64)
    made[found["word"].to_numpy()] = found["bits"].to_numpy()
    return made


def in_bitmap(made: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys may be in the bitmap: all that are listed, and few others unless it is full."""
    place = keys & (64 * len(made) - 1)
    return (made[place >> 6] >> (place & 63)) & 1 == 1


def distinct_groups(members: DataFrame) -> DataFrame:
    """Of the groups with two or more members, one for each set of members. Columns: group, id."""
    mark = F.xxhash64("id")
    kinds = members.groupBy("group").agg(F.count("*").alias("n"), F.bit_xor(mark).alias("x"), F.sum(mark % 1000003).alias("s"))
    chosen = kinds.where("n > 1").groupBy("n", "x", "s").agg(F.min("group").alias("group")).select("group")
    return members.join(chosen, "group")


class Links:
    """Union-find over the members of one task."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def join(self, one: int, others: np.ndarray) -> None:
        """Put `one` and all others into the same component."""
        roots = np.unique(self.root[np.append(others, one)])
        if len(roots) > 1:
            self.root[np.isin(self.root, roots)] = roots[0]


def whole_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables that hold all rows of their keys, from batches sorted by their first column."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        if table.num_rows:
            keys = table.column(0).to_numpy()
            last = int(np.searchsorted(keys, keys[-1]))
            if last:
                yield table.slice(0, last)
            table = table.slice(last)
        rest = table
    if rest is not None and rest.num_rows:
        yield rest


def linked_members(
    members: DataFrame,
    content: str,
    limit: int,
    prepare: Callable[[pa.Array], Sequence],
    link: Callable[[Sequence, np.ndarray, Links], None],
    link_small: Callable[[Sequence, np.ndarray, np.ndarray], np.ndarray] | None = None,
) -> DataFrame:
    """Rows (a, b) that connect the linked members of each group.

    `members` has the columns group, id, weight and `content`. `prepare` turns
    contents into what is compared, for many groups at once. `link` gets a
    slice of that for one task, with the block (0 or 1) of each member, and
    joins what belongs together; members of one block are only to be compared
    when the task has no other block. Blocks weigh about `limit`.
    `link_small` does the same for many groups of up to SMALL_GROUP members at
    once: it gets all contents with the groups' begins and sizes there, and
    returns for each member the place of one that stands for its component.
    """
    sizes = members.groupBy("group").agg(F.ceil(F.sum("weight") / limit).cast("int").alias("blocks"))
    block, other = F.pmod(F.xxhash64("id"), F.greatest("blocks", F.lit(1))).cast("int"), F.col("other")
    dealt = (
        members.join(sizes, "group")
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.greatest("blocks", F.lit(1)) - 1)))
        .select(
            F.xxhash64("group", F.least("block", other), F.greatest("block", other)).alias("task"),
            (F.col("block") > other).cast("int").alias("side"),
            "id",
            "weight",
            content,
        )
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_keys(batches):
            tasks, ids, sides = (table[name].to_numpy() for name in ("task", "id", "side"))
            before = np.cumsum(table["weight"].to_numpy()) // limit
            begins = np.flatnonzero(np.diff(tasks, prepend=tasks[0] - 1))
            parts = begins[np.flatnonzero(np.diff(before[begins], prepend=-1))]
            found = []
            for first, last in zip(parts.tolist(), [*parts[1:].tolist(), len(tasks)], strict=True):
                contents = prepare(table[content].slice(first, last - first).combine_chunks())
                own = begins[(begins >= first) & (begins < last)]
                ends = np.append(own[1:], last)
                if link_small:
                    small = (ends - own <= SMALL_GROUP) & (np.add.reduceat(sides[first:last], own - first) == 0)
                    root = link_small(contents, own[small] - first, (ends - own)[small])
                    child = np.flatnonzero(root != np.arange(last - first))
                    found.append(np.stack([ids[first:last][child], ids[first:last][root[child]]]))
                    own, ends = own[~small], ends[~small]
                for begin, end in zip(own.tolist(), ends.tolist(), strict=True):
                    if end - begin > 1:
                        links = Links(end - begin)
                        link(contents[begin - first : end - first], sides[begin:end], links)
                        child = np.flatnonzero(links.root != np.arange(end - begin))
                        found.append(np.stack([ids[begin:end][child], ids[begin:end][links.root[child]]]))
            a, b = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return dealt.repartition("task").sortWithinPartitions("task").mapInArrow(run, "a bigint, b bigint")


def link_similar_sets(sets: list[np.ndarray], sides: np.ndarray, links: Links, similarity: float) -> None:
    """Join sets whose exact Jaccard similarity is at least `similarity`.

    Each set is compared at once with all that may still matter: those of
    the other block, or the later ones if there is one block, without the
    members it is already connected with.
    """
    if len(sets) == 2:
        common = len(np.intersect1d(*sets, assume_unique=True))
        if common and common >= similarity * (len(sets[0]) + len(sets[1]) - common) - 1e-9:
            links.join(0, np.array([1]))
        return
    sizes = np.array([len(s) for s in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    begins = np.concatenate([[0], np.cumsum(sizes)])
    seen = np.zeros(int(codes.max(initial=0)) + 1, bool)
    two = bool(sides.any()) and not bool(sides.all())
    order = np.argsort(-sizes, kind="stable")
    for place, i in enumerate(order.tolist()):
        if two and sides[i] or not sizes[i]:
            continue
        rest = np.flatnonzero(sides == 1) if two else order[place + 1 :]
        ratio = np.minimum(sizes[rest], sizes[i]) >= similarity * np.maximum(sizes[rest], sizes[i]) - 1e-9
        rest = np.sort(rest[ratio & (links.root[rest] != links.root[i])])
        if not len(rest):
            continue
        own = codes[begins[i] : begins[i + 1]]
        seen[own] = True
        if len(rest) < 8:
            common = np.array([int(seen[codes[begins[j] : begins[j + 1]]].sum()) for j in rest.tolist()])
        else:
            common = np.diff(np.concatenate([[0], np.cumsum(seen[codes])])[begins])[rest]
        seen[own] = False
        close = common >= similarity * (sizes[rest] + sizes[i] - common) - 1e-9
        if close.any():
            links.join(i, rest[close])
