"""Landed archives: manifest selection and zipped-CSV ingestion.

Archives arrive as zipped CSV, one member per archive. The listing (path,
reference, file_name, length, content) is the shape of Spark's `binaryFile`
source plus the snapshot and manifest name. Unzipping and CSV parsing run
inside executor tasks with `mapInPandas`: each task streams one archive's
member through Python's C-implemented csv reader and yields bounded Arrow
batches, so no archive passes through the driver. Archives in a folder are
listed without their content and read from where they lie, so they may be of
any size; a table of archives holds each one's content in a cell, which goes
to Python in pieces and through a temporary file there.
"""

from __future__ import annotations

import csv
import io
import re
import sys
import tempfile
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO
from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regstack import schemas

# Ship this module's parsing code to Python workers by value, so executors
# need only pandas and the standard library, not an installed copy of the
# package.
try:
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass

_NAME = re.compile(r"^(?P<entity>.*?)(?P<num>[0-9]*)\.zip$", re.IGNORECASE)

# Bronze table written for each landed entity.
ENTITY_TABLES = {
    "Estabelecimentos": "estabelecimentos_bronze",
    "Empresas": "empresas_bronze",
    "Cnaes": "cnaes_bronze",
    "Municipios": "municipios_bronze",
    "Naturezas": "naturezas_bronze",
}


@dataclass(frozen=True)
class CsvDialect:
    """How the registry writes its CSV members."""

    separator: str = ";"
    quote: str = '"'
    encoding: str = "ISO-8859-1"


def read_landing_files(spark: SparkSession, path: str) -> DataFrame:
    """List zipped archives under `path` (folders `<YYYY-MM>/...`), without reading them."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.zip")
        .option("recursiveFileLookup", "true")
        .load(path)
    )
    reference = F.regexp_extract("path", r"/([0-9]{4}-[0-9]{2})/", 1)
    parent = F.regexp_extract("path", r"/([^/]+)/[^/]+$", 1)
    leaf = F.regexp_extract("path", r"/([^/]+)$", 1)
    file_name = F.when(parent.rlike(r"\A[0-9]{4}-[0-9]{2}\z"), leaf).otherwise(F.concat(parent, F.lit(".zip")))
    return files.select(
        "path",
        reference.alias("reference"),
        file_name.alias("file_name"),
        "length",
        F.col("modificationTime").alias("modification_time"),
    )


def select_active(landing: DataFrame, manifest: DataFrame, active: bool = True) -> DataFrame:
    """Archives whose (reference, file_name) has a manifest row with status exactly 'active', or all others."""
    listed = manifest.where(F.col("status") == "active").select("reference", "file_name")
    return landing.join(listed, ["reference", "file_name"], "left_semi" if active else "left_anti")


def pending_snapshots(active_archives: DataFrame, bronze_establishments: DataFrame) -> DataFrame:
    """Snapshots with active archives but no establishment rows in bronze yet."""
    loaded = bronze_establishments.select("reference").distinct()
    return (
        active_archives.groupBy("reference")
        .agg(F.count(F.lit(1)).alias("active_archives"), F.sum("length").cast("bigint").alias("bytes"))
        .join(loaded, "reference", "left_anti")
    )


def split_file_name(file_name: str) -> tuple[str, str | None]:
    """'Estabelecimentos3.zip' -> ('Estabelecimentos', '3'); 'Cnaes.zip' -> ('Cnaes', None)."""
    m = _NAME.match(file_name or "")
    if not m:
        return file_name, None
    return m.group("entity"), (m.group("num") or None)


def open_archive(path: str) -> BinaryIO:
    """One archive, read from its local or remote path piece by piece."""
    if "://" not in path or path.startswith("file:"):
        return open(re.sub(r"^file:/+", "/", path), "rb")
    from pyarrow import fs

    filesystem, name = fs.FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", path), safe=":/"))
    return filesystem.open_input_file(name)


# Stands for a carriage return inside a record while it is split, which the csv
# reader would take for its end. No text holds this code point.
_RETURN = "\uffff"


def _lines(text: io.TextIOWrapper) -> Iterator[str]:
    """Lines ended by a newline, with every other carriage return as _RETURN."""
    for line in text:
        if "\r" in line:
            end = 2 if line.endswith("\r\n") else 0
            line = line[: len(line) - end].replace("\r", _RETURN) + line[len(line) - end :]
        yield line


def parse_archive(archive: BinaryIO, dialect: CsvDialect = CsvDialect()) -> Iterator[list[str | None]]:
    """Records of the single CSV member of one zip archive; empty fields become None.

    Records end at a newline outside quotes, with or without a carriage return
    before it. Fields may be of any length, and empty lines are skipped.
    """
    csv.field_size_limit(sys.maxsize)
    with archive, zipfile.ZipFile(archive) as zf:
        members = [i for i in zf.infolist() if not i.is_dir()]
        if len(members) != 1:
            raise ValueError(f"expected one member per archive, found {len(members)}")
        with zf.open(members[0]) as raw:
            text = io.TextIOWrapper(raw, encoding=dialect.encoding, newline="\n")
            reader = csv.reader(
                _lines(text), delimiter=dialect.separator, quotechar=dialect.quote, doublequote=True, strict=False
            )
            for record in reader:
                if record:  # an empty line is no record
                    yield [v.replace(_RETURN, "\r") if v != "" else None for v in record]


#: Bytes of an archive's content that go to Python in one row.
PIECE_BYTES = 1 << 20

# Beside the positional fields: the record's number in its archive, and the
# fields that it has beyond them (null for almost every record).
PARSED = T.StructType(
    [
        *schemas.INGESTED.fields,
        T.StructField("record", T.LongType()),
        T.StructField("extra_fields", T.ArrayType(T.StringType())),
    ]
)
_COLUMNS = PARSED.fieldNames()


def _parser(dialect: CsvDialect, batch_rows: int):
    width = schemas.LANDING_WIDTH

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out: list[list[str | None]] = []
        held = None
        for batch in batches:
            for row in batch.itertuples(index=False):
                if "content" in batch:
                    held = held or tempfile.TemporaryFile()
                    held.write(row.content or b"")
                    if not row.last:
                        continue
                archive, held = held or open_archive(row.path), None
                entity, num = split_file_name(row.file_name)
                for number, record in enumerate(parse_archive(archive, dialect), 1):
                    values = (record + [None] * width)[:width]
                    out.append([entity, row.reference, num, *values, number, record[width:] or None])
                    if len(out) >= batch_rows:
                        yield pd.DataFrame(out, columns=_COLUMNS)
                        out = []
        if out:
            yield pd.DataFrame(out, columns=_COLUMNS)

    return parse


def _in_pieces(listing: DataFrame) -> DataFrame:
    """Each archive as rows with PIECE_BYTES of its content, in order, the final one marked as last."""
    last = F.floor(F.coalesce(F.length("content"), F.lit(0)) / PIECE_BYTES).cast("int")
    pieces = F.transform(
        F.sequence(F.lit(0), last),
        lambda i: F.struct(F.substring("content", i * PIECE_BYTES + 1, F.lit(PIECE_BYTES)).alias("content"), (i == last).alias("last")),
    )
    return listing.select("path", "reference", "file_name", F.inline(pieces))


def parse_archives(
    archives: DataFrame,
    dialect: CsvDialect = CsvDialect(),
    batch_rows: int = 10_000,
    spread: int | None = None,
) -> DataFrame:
    """One row for each record: entity, reference, file_num, Prop_0..Prop_29, record, extra_fields.

    Archives are spread over as many partitions, so each task handles about
    one, whatever the layout of their table. Ranges of paths do that exactly,
    but find their bounds by reading the rows once more, so they serve only
    listings without content.
    """
    held = "content" in archives.columns
    listing = archives.select("path", "reference", "file_name", *(["content"] if held else []))
    n = spread or max(1, listing.count())
    spread_out = _in_pieces(listing.repartition(n)) if held else listing.repartitionByRange(n, "path")
    return spread_out.mapInPandas(_parser(dialect, batch_rows), PARSED)
