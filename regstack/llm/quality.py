"""Text quality from compression with dictionaries of good and of bad text.

Two zstandard dictionaries are built from labelled text. Text that shrinks
more with the good one than with the bad one resembles good text. The
difference, relative to the compressed size, is calibrated to a probability
on labelled documents that neither dictionary has seen. The calibration also
knows how far a text shrinks at all, because endless repetition shrinks to
nothing with any dictionary and tells the two apart no longer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Documents of each label that training reads at most, half for the
#: dictionaries and half for the calibration. No more are taken once they
#: hold so many bytes.
LABELLED_DOCUMENTS = 4_000
LABELLED_BYTES = 32 << 20
DICTIONARY_BYTES = 64 << 10
#: Text is compressed in parts of this size, so that the dictionaries count
#: for the end of a long document as much as for its beginning.
PART_BYTES = 4096
#: A larger difference says no more than this one.
CLEAR_DIFFERENCE = 0.15


class Compressors:
    """Compressed sizes of texts with either dictionary."""

    def __init__(self, good: bytes, bad: bytes):
        self.sides = []
        for content in (good, bad):
            made = zstandard.ZstdCompressionDict(content)
            made.precompute_compress(level=3)
            self.sides.append(zstandard.ZstdCompressor(dict_data=made, write_content_size=False, write_dict_id=False))

    def evidence(self, text: bytes) -> tuple[float, float]:
        """How much better the good dictionary fits, and the logarithm of the compressed share of the size."""
        parts = [text[i : i + PART_BYTES] for i in range(0, len(text), PART_BYTES)]
        good, bad = (sum(len(side.compress(part)) for part in parts) for side in self.sides)
        difference = (bad - good) / max(1, good + bad)
        share = min(1.0, (good + bad) / 2 / max(1, len(text)))
        return max(-CLEAR_DIFFERENCE, min(CLEAR_DIFFERENCE, difference)), float(np.log(share + 0.01))


@dataclass(frozen=True)
class QualityModel:
    good: bytes
    bad: bytes
    weights: tuple[float, float, float]  # of the difference, of the share, and the constant

    def score(self, documents: DataFrame, column: str = "score") -> DataFrame:
        """`documents` with the probability of good quality, from whole texts.

        Null counts as empty, and an empty text scores low. All
        columns stay as they are; `column` must not be one of them.
        """

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sizes = Compressors(self.good, self.bad)
            for batch in batches:
                texts = pc.fill_null(batch["text"].cast(pa.binary()), b"")
                scores = _probability([sizes.evidence(text.as_py()) for text in texts], np.array(self.weights))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, column])

        return documents.mapInArrow(run, T.StructType([*documents.schema.fields, T.StructField(column, T.DoubleType())]))


def _probability(evidence: list[tuple[float, float]], weights: np.ndarray) -> np.ndarray:
    rows = np.array(evidence, np.float64).reshape(-1, 2)
    return 1 / (1 + np.exp(-np.clip(rows @ weights[:2] + weights[2], -30, 30)))


def calibrate(evidence: list[tuple[float, float]], labels: np.ndarray) -> tuple[float, float, float]:
    """Weights of a logistic regression, by Newton's method with a slight pull to zero."""
    rows = np.array(evidence, np.float64)
    mean, spread = rows.mean(axis=0), rows.std(axis=0) + 1e-9
    rows = np.append((rows - mean) / spread, np.ones((len(rows), 1)), axis=1)
    weights = np.zeros(3)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        curvature = (rows * (p * (1 - p))[:, None]).T @ rows + 1e-2 * np.eye(3)
        step = np.linalg.solve(curvature, rows.T @ (labels - p) - 1e-2 * weights)
        weights += step
        if np.abs(step).max() < 1e-9:
            break
    slopes = weights[:2] / spread
    return float(slopes[0]), float(slopes[1]), float(weights[2] - slopes @ mean)


def fit(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from the documents that `labels` (doc_id, quality 0 or 1) marks.

    At most LABELLED_DOCUMENTS of each label are used, chosen by a hash of
    their ids, but a score stands for the share of good ones among all that are
    marked. A document with contradicting labels teaches nothing, and of rows
    that repeat a doc_id one does, the same in every run. Raises ValueError
    unless both labels occur with some text, or there are no documents at all,
    which leaves nothing to score.
    """
    clear = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id")
    clear = clear.agg(F.min("quality").alias("label"), F.max("quality").alias("high")).where("label = high").drop("high")
    marked = {r.label: r["count"] for r in clear.groupBy("label").count().collect()}
    mark = F.xxhash64("doc_id", F.lit("quality"))
    chosen = [clear.where(F.col("label") == y).orderBy(mark, "doc_id").limit(LABELLED_DOCUMENTS) for y in (0, 1)]
    chosen = F.broadcast(chosen[0].union(chosen[1]))  # at most 2 * LABELLED_DOCUMENTS rows
    rows = documents.select("doc_id", F.col("text").cast("binary").alias("text")).join(chosen, "doc_id")
    one = F.min(F.struct(F.xxhash64("text").alias("mark"), "text")).alias("one")
    rows = rows.where(F.length("text") > 0).groupBy("doc_id", "label").agg(one).select("doc_id", "label", "one.*")
    rows = rows.orderBy("mark", "doc_id")
    texts: dict[int, list[bytes]] = {0: [], 1: []}
    taken = {0: 0, 1: 0}
    for row in rows.select("label", "text").toLocalIterator():
        if taken[row.label] < LABELLED_BYTES:
            texts[row.label].append(bytes(row.text))
            taken[row.label] += len(row.text)
    if documents.isEmpty():
        return QualityModel(bytes(64), bytes(64), (0.0, 0.0, 0.0))
    if min(map(len, texts.values())) < 2:
        raise ValueError("quality labels of both kinds are needed, with at least two texts each")
    good, bad = (_dictionary(texts[y][::2]) for y in (1, 0))
    sizes = Compressors(good, bad)
    held = [(sizes.evidence(text), y) for y in (0, 1) for text in texts[y][1::2]]
    labelled = np.array([y for _, y in held])
    difference, share, constant = calibrate([e for e, _ in held], labelled)
    # The bounds take as many bad documents as good ones, however rare those are.
    constant += float(np.log(marked[1] / marked[0]) - np.log(labelled.sum() / (1 - labelled).sum()))
    return QualityModel(good, bad, (difference, share, constant))


def _dictionary(texts: list[bytes]) -> bytes:
    """A trained dictionary, or the texts themselves where they are too few to train one."""
    parts = [text[i : i + PART_BYTES] for text in texts for i in range(0, len(text), PART_BYTES)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, parts).as_bytes()
    except zstandard.ZstdError:
        return b"".join(parts)[-DICTIONARY_BYTES:]
