"""What each quality filter removes, for every order in which the filters may run.

Documents are counted by the set of filters that they fail, which makes a
tensor of 2x2x2x2x2 counts for each part of the corpus. Every figure of every
order is a contraction of that tensor: along each filter's axis it takes the
documents that pass, those that fail, or all.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regstack.llm.exact_copies import exact_copies

FILTERS = "ABCDE"
PASS, FAIL, ALL = (1, 0), (0, 1), (1, 1)
ORDERS = ["".join(order) for order in permutations(FILTERS)]
#: Documents are counted as they are, and those labelled good and toxic once more.
COUNTS = ["documents", "good", "toxic"]
FIGURES = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def failed_by_text() -> dict[str, F.Column]:
    """What makes a document fail those filters that look at nothing but its text."""
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda word: word != "")
    upper = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {
        "A": F.size(words) < 200,  # too short
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),  # repeats its words
        "C": 100 * upper.cast("bigint") > 3 * F.length(text).cast("bigint"),  # shouts
        "D": text.rlike("[#$%&*|]"),  # holds markup or code
    }


def failure_counts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents of each part by the filters that they fail: part, cell (a bit for each filter, the first highest), COUNTS."""
    failed = failed_by_text()
    own = documents.select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("part"), *[c.alias(f) for f, c in failed.items()])
    copies = exact_copies(own, smallest=True, also=["part", *failed])
    marks = labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    # E: the text stands in a document with a smaller doc_id too.
    is_copy = F.coalesce(F.col("doc_id") > F.col("keep_id"), F.lit(False)).alias("E")
    found = copies.select("doc_id", "part", *failed, is_copy).join(marks, "doc_id", "left")
    cell = sum(F.col(name).cast("int") * 2**place for place, name in enumerate(reversed(FILTERS)))
    return found.groupBy("part", cell.alias("cell")).agg(
        F.count("*").alias("documents"),
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in COUNTS[1:]],
    )


def _contract(tensors: np.ndarray, choices: np.ndarray) -> np.ndarray:
    """For each tensor and each row of `choices`, the sum of the cells chosen along every axis."""
    return np.einsum("tabcde,qa,qb,qc,qd,qe->tq", tensors, *choices.transpose(1, 0, 2), optimize=True)


def contractions(tensors: np.ndarray) -> np.ndarray:
    """FIGURES for each order and step, from tensors (part, count, 2, 2, 2, 2, 2): (part, order * step, figure)."""
    steps = [(order, step) for order in ORDERS for step in range(len(FILTERS))]

    def choices(earlier: tuple, own: tuple, later: tuple) -> np.ndarray:
        """PASS, FAIL or ALL along each filter's axis, by its place before, at or after each step."""
        return np.array([
            [earlier if order.index(f) < step else own if order.index(f) == step else later for f in FILTERS]
            for order, step in steps
        ])

    documents = tensors[:, 0]
    kept = _contract(documents, choices(PASS, PASS, ALL))
    removed = choices(PASS, FAIL, ALL)
    lost = [_contract(tensors[:, count], removed) for count in range(len(COUNTS))]
    failing = _contract(documents, choices(ALL, FAIL, ALL))
    only = _contract(documents, choices(PASS, FAIL, PASS))
    filters = np.array([FILTERS.index(order[step]) for order, step in steps])
    shapley = np.stack([lost[0][:, filters == f].sum(axis=1) for f in range(len(FILTERS))], axis=1)[:, filters]
    return np.stack([kept, lost[0], failing - lost[0], only, lost[1], lost[2], shapley], axis=-1)


def audit(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Per part, order of the filters and step, what the filter at that step removes.

    `documents` has doc_id, text and lang, whose values are the parts (null:
    the empty string); `labels` has doc_id, quality and toxic. A null text
    counts as empty. Labels that repeat a doc_id count if one of them says 1,
    and no label belongs to a null doc_id. Without documents there are no
    parts and no rows.

    kept: documents left after the step. removed: those that it takes away,
    of which good_lost and toxic_lost are labelled so. redundant: those that
    fail its filter but had gone before. unique_fails: those that fail no
    other filter. shapley: what its filter removes in all orders together.
    """
    counts = failure_counts(documents, labels)
    cells = F.collect_list(F.struct("cell", *COUNTS)).alias("cells")  # 32 at most
    n = len(ORDERS) * len(FILTERS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                tensor = np.zeros((1, len(COUNTS), 2 ** len(FILTERS)), np.int64)
                for cell in batch["cells"][row].as_py():
                    tensor[0, :, cell["cell"]] = [cell[name] for name in COUNTS]
                figures = contractions(tensor.reshape(1, len(COUNTS), *[2] * len(FILTERS)))[0]
                columns = [
                    batch["part"].take(pa.array(np.full(n, row))),
                    pa.array(np.repeat(ORDERS, len(FILTERS))),
                    pa.array(np.tile(np.arange(1, len(FILTERS) + 1, dtype=np.int32), len(ORDERS))),
                    *[pa.array(figures[:, i]) for i in range(len(FIGURES))],
                ]
                yield pa.RecordBatch.from_arrays(columns, ["part", "filter_order", "step", *FIGURES])

    schema = "part string, filter_order string, step int, " + ", ".join(f"{name} bigint" for name in FIGURES)
    return counts.groupBy("part").agg(cells).mapInArrow(run, schema)
