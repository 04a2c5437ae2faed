"""Benchmark text inside training documents, found with Wu-Manber search over words.

Every WINDOW_WORDS consecutive words of a benchmark item are one pattern. All
patterns are sought at once: a shift table over blocks of words says how far
the search may jump, a table of the patterns' last blocks selects those that
may end here, and a direct comparison decides.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regstack.llm.columns import unused
from regstack.llm.words import ALPHANUMERIC
from regstack.sources.tables import checkpoint_dir

WINDOW_WORDS = 10
#: Words that the shift table looks at together.
BLOCK_WORDS = 3
#: Patterns searched for at once, and so held in each worker's memory.
PATTERNS_AT_ONCE = 300_000

_SEPARATED = bytes(
    (i + 32 if 65 <= i <= 90 else i) if member else 32 for i, member in enumerate(ALPHANUMERIC.tolist())
)
PASSAGES = "array<struct<item:string,start:int,end:int>>"


def split_words(text: bytes) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, with A-Z in lower case."""
    return text.translate(_SEPARATED).split()


class Patterns:
    """Wu-Manber tables for word patterns of one length."""

    def __init__(self, length: int, items: dict[tuple[bytes, ...], set[str]]):
        self.length, self.block = length, min(BLOCK_WORDS, length)
        self.farthest = length - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.ending: dict[tuple[bytes, ...], dict[bytes, list]] = defaultdict(lambda: defaultdict(list))
        for pattern, owners in items.items():
            for end in range(self.block, length + 1):
                part = pattern[end - self.block : end]
                self.shift[part] = min(self.shift.get(part, length), length - end)
            self.ending[part][pattern[0]].append((list(pattern), sorted(owners)))

    def search(self, words: list[bytes]) -> Iterator[tuple[int, list[str]]]:
        """Where each occurrence begins, and the items it belongs to."""
        length, block, farthest, shift = self.length, self.block, self.farthest, self.shift
        end = length
        while end <= len(words):
            last = tuple(words[end - block : end])
            step = shift.get(last, farthest)
            if not step:
                begin, step = end - length, 1
                for pattern, owners in self.ending[last].get(words[begin], ()):
                    if words[begin:end] == pattern:
                        yield begin, owners
            end += step


def _pattern_blocks(benchmark: DataFrame, at_once: int) -> Iterator[dict[int, dict[tuple[bytes, ...], set[str]]]]:
    """The patterns of all items by length, at most about `at_once` at a time."""
    found, n = defaultdict(lambda: defaultdict(set)), 0
    rows = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("binary")).where("text is not null")
    for item, text in rows.toLocalIterator():
        words = split_words(bytes(text))
        length = min(WINDOW_WORDS, len(words))
        for begin in range(len(words) - length + 1 if words else 0):
            found[length][tuple(words[begin : begin + length])].add(item or "")
            n += 1
        if n >= at_once:
            yield found
            found, n = defaultdict(lambda: defaultdict(set)), 0
    if n:
        yield found


def find_passages(documents: DataFrame, benchmark: DataFrame, column: str = "passages") -> DataFrame:
    """`documents` with a column of benchmark passages: item, first word and the word after the last.

    `documents` needs a text column and keeps all its columns; `column` must
    not be one of them. `benchmark` needs item_id and text. An item of fewer
    than WINDOW_WORDS words is sought as a whole, one without words or text
    never occurs, and an item without an item_id is reported as ''. Items
    may repeat. Benchmarks of more than PATTERNS_AT_ONCE windows are sought
    part by part, so that the tables of one part fit into a worker.
    """
    checkpoint_dir(documents.sparkSession)
    schema = T.StructType([*documents.schema.fields, T.StructField(column, T._parse_datatype_string(PASSAGES))])
    found = documents.withColumn(column, F.expr(f"cast(array() as {PASSAGES})"))
    for part, patterns in enumerate(_pattern_blocks(benchmark, PATTERNS_AT_ONCE)):
        sent = documents.sparkSession.sparkContext.broadcast({k: dict(v) for k, v in patterns.items()})
        if part:
            found = found.checkpoint()

        def run(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            tables = [Patterns(length, items) for length, items in sent.value.items()]
            for batch in batches:
                passages = batch[column].to_pylist()
                for row, text in enumerate(batch["text"].cast(pa.binary())):
                    words = split_words(text.as_py() or b"")
                    for table in tables:
                        for begin, items in table.search(words):
                            passages[row] += [{"item": i, "start": begin, "end": begin + table.length} for i in items]
                kind = batch.schema.field(column).type
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(passages, kind)], batch.schema.names)

        found = found.mapInArrow(run, schema)
    return found


def contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: doc_id, n_words, passages, hit (covered words as disjoint spans) and items (ids, sorted as text).

    A null text has no words. Columns other than doc_id and text are ignored;
    repeated rows are judged one by one.
    """
    counted = find_passages(documents.select("doc_id", "text"), benchmark)
    schema = f"doc_id bigint, n_words bigint, passages {PASSAGES}, hit array<struct<start:int,end:int>>, items array<string>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passages = batch["passages"]
            hit, items = [], []
            for row in passages.to_pylist():
                spans: list[dict[str, int]] = []
                for begin, end in sorted({(p["start"], p["end"]) for p in row}):
                    if spans and begin <= spans[-1]["end"]:
                        spans[-1]["end"] = max(end, spans[-1]["end"])
                    else:
                        spans.append({"start": begin, "end": end})
                hit.append(spans)
                items.append(sorted({p["item"] for p in row}))
            texts = pc.fill_null(batch["text"].cast(pa.binary()), b"").to_pylist()
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array([len(split_words(t)) for t in texts], pa.int64()),
                    passages,
                    pa.array(hit, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                    pa.array(items, pa.list_(pa.string())),
                ],
                ["doc_id", "n_words", "passages", "hit", "items"],
            )

    return counted.mapInArrow(run, schema)


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any benchmark passage, columns unchanged."""
    column = unused(documents, "_passages")
    return find_passages(documents, benchmark, column).where(F.size(column) == 0).drop(column)
