"""Web captures in WARC archives, and their histories in order of URL and time.

Archives are written and read by Spark, so they may lie in any store it
reaches. Each archive's index is one locally sorted run. The runs are merged
range by range with a loser tree into capture histories in global order.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regstack.sources.tables import checkpoint_dir

#: Payloads below this size are stored again rather than referred to.
LEAST_REVISIT_BYTES = 1000
#: Captures in one archive at most; one task reads an archive, holding it packed.
RECORDS_PER_ARCHIVE = 2_000
#: Captures whose histories are merged in one task.
CAPTURES_PER_RANGE = 200_000

_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_RECORD_END = "\r\n\r\n"
_CAPTURE_URN = "urn:capture:"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CAPTURE_SCHEMA = (
    "url_key string, captured_at timestamp, page_id bigint, url string, record_type string, refers_to bigint,"
    " payload_bytes bigint, payload_digest string, archive string, position bigint"
)


def _header(name: str, value: F.Column) -> F.Column:
    return F.when(value.isNotNull(), F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))).otherwise("")


def _utc(time: str) -> F.Column:
    """The time as WARC dates are written, to the microsecond and whatever the session's time zone."""
    micros = F.unix_micros(time)
    day = F.floor(micros / F.lit(86_400_000_000))
    rest = micros - day * 86_400_000_000
    second = F.floor(rest / F.lit(1_000_000))
    parts = [F.floor(second / 3600), F.floor(second / 60) % 60, second % 60, rest % 1_000_000]
    return F.concat(F.date_from_unix_date(day.cast("int")).cast("string"), F.format_string("T%02d:%02d:%02d.%06dZ", *parts))


def write_archives(captures: DataFrame, path: str) -> None:
    """Write one WARC record for each capture (page_id, url, captured_at, html) into gzip archives under `path`.

    Of the captures with equal payloads of LEAST_REVISIT_BYTES or more, the
    one with the largest page_id is a full response, and the others are
    revisits that refer to it. Rows that repeat this page_id are responses
    too. Null html is an empty payload; a null url, time or page_id leaves
    its header out. Other columns are ignored.
    """
    html = F.coalesce("html", F.lit(""))
    payload = html.cast("binary")
    records = captures.select("page_id", "url", "captured_at", html.alias("html"), F.length(payload).alias("bytes"), F.sha1(payload).alias("digest"))
    originals = (
        records.where((F.col("bytes") >= LEAST_REVISIT_BYTES) & F.col("page_id").isNotNull())
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
        .select("digest", "original")
    )
    found = records.join(originals, "digest", "left")
    revisit = F.coalesce(F.col("original") != F.coalesce("page_id", F.lit(-1)), F.lit(False)) & (F.col("bytes") >= LEAST_REVISIT_BYTES)
    block = F.when(revisit, "").otherwise(F.concat(F.lit(_HTTP), "html"))
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        F.when(revisit, "WARC-Type: revisit\r\n").otherwise("WARC-Type: response\r\n"),
        _header("WARC-Record-ID", F.format_string(f"<{_CAPTURE_URN}%d>", "page_id")),
        # White space would end the header or the address.
        _header("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20]", "%20")),
        _header("WARC-Date", _utc("captured_at")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest", F.lit("\r\n")),
        F.format_string("X-Payload-Length: %d\r\n", "bytes"),
        F.when(revisit, F.format_string(f"WARC-Refers-To: <{_CAPTURE_URN}%d>\r\nWARC-Profile: {_PROFILE}\r\n", "original")).otherwise(""),
        F.format_string("Content-Length: %d\r\n\r\n", F.length(block.cast("binary"))),
        block,
    )
    writer = found.select(record.alias("value")).write.option("lineSep", _RECORD_END).option("compression", "gzip")
    writer.option("maxRecordsPerFile", RECORDS_PER_ARCHIVE).text(path)


def url_key(url: str | None) -> str:
    """The address with its host's labels reversed, so that pages of one site and domain sort together."""
    try:
        parts = urlsplit((url or "").lower())
        host = parts.hostname or ""
    except ValueError:
        return (url or "").lower()
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(host.removeprefix('www.').split('.')))}){parts.path or '/'}{query}"


def parse_archive(content: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Position, headers (names in lower case) and block of every record, unpacked one after another."""
    stream, at = io.BytesIO(content), 0
    if content.startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    while version := stream.readline():
        headers = {}
        while line := stream.readline().strip():
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip()
        size = int(headers.get("content-length", -1))
        block = stream.read(max(0, size))
        if not version.startswith(b"WARC/") or len(block) != size:
            raise ValueError(f"no complete WARC record at byte {at}")
        yield at, headers, block
        stream.read(len(_RECORD_END))
        at = stream.tell()


def _page(reference: str | None) -> int | None:
    found = re.fullmatch(rf"<{_CAPTURE_URN}(-?\d+)>", reference or "")
    return int(found[1]) if found else None


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """The index of all archives under `path`, one sorted run for each archive.

    Responses are digested anew; a digest that differs from its header raises
    ValueError. Revisits carry the size and digest of the payload they repeat.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, content in zip(batch["path"], batch["content"], strict=True):
                rows = []
                for at, headers, block in parse_archive(content.as_py()):
                    kind, size = headers.get("warc-type"), headers.get("x-payload-length")
                    if kind not in ("response", "revisit"):
                        continue
                    digest = headers.get("warc-payload-digest", "").removeprefix("sha1:")
                    if kind == "response":
                        payload = block.partition(b"\r\n\r\n")[2]
                        size, stored, digest = len(payload), digest, hashlib.sha1(payload).hexdigest()
                        if stored and stored != digest:
                            raise ValueError(f"{archive.as_py()}: damaged payload at byte {at}")
                    url, date = headers.get("warc-target-uri"), headers.get("warc-date")
                    when = datetime.fromisoformat(date).astimezone(UTC) if date else None
                    page = _page(headers.get("warc-record-id"))
                    refers_to = _page(headers.get("warc-refers-to"))
                    rows.append((url_key(url), when, page, url, kind, refers_to, int(size or 0), digest, archive.as_py(), at))
                rows.sort(key=_order)
                yield _batch(rows)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.where("length > 0").select("path", "content").mapInArrow(run, CAPTURE_SCHEMA)


def _order(row: tuple) -> tuple:
    """URL key, time and page; nulls first, as Spark sorts them."""
    return row[0], row[1] is not None, row[1], row[2] is not None, row[2], row[8], row[9]


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.string(), pa.timestamp("us", "UTC"), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
    names = [column.split()[0] for column in CAPTURE_SCHEMA.split(", ")]
    columns = zip(*rows, strict=True) if rows else ([] for _ in kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree: each step replays one path of lost comparisons."""
    k = len(runs)
    places = [0] * k

    def head(run: int) -> tuple:
        return (0, _order(runs[run][places[run]]), run) if places[run] < len(runs[run]) else (1, (), run)

    # tree[1:] holds the loser of each inner node, tree[0] the winner; leaves are k..2k-1.
    winners = [None] * k + [head(run) for run in range(k)]
    tree = [None] * k
    for node in range(k - 1, 0, -1):
        winners[node], tree[node] = sorted((winners[2 * node], winners[2 * node + 1]))
    best = winners[1] if k > 1 else winners[-1] if k else (1, (), 0)
    while best[0] == 0:
        run = best[2]
        yield runs[run][places[run]]
        places[run] += 1
        best, node = head(run), (run + k) // 2
        while node:
            if tree[node] < best:
                tree[node], best = best, tree[node]
            node //= 2


def capture_histories(captures: DataFrame) -> DataFrame:
    """All captures in global order of url_key, captured_at and page_id.

    The order is cut into ranges of about CAPTURES_PER_RANGE captures, and the
    part of every run that falls into a range is merged there. A page captured
    any number of times is spread over ranges by time.
    """
    checkpoint_dir(captures.sparkSession)
    captures = captures.checkpoint()
    ranges = max(1, round(captures.count() / CAPTURES_PER_RANGE))
    order = ["url_key", "captured_at", "page_id", "archive", "position"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs: dict[str, list[tuple]] = {}
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                runs.setdefault(row[8], []).append(row)
        merged: list[tuple] = []
        for row in merge_runs(list(runs.values())):
            merged.append(row)
            if len(merged) == 10_000:
                yield _batch(merged)
                merged = []
        yield _batch(merged)

    dealt = captures.repartitionByRange(ranges, *order).sortWithinPartitions("archive", *order)
    return dealt.mapInArrow(run, CAPTURE_SCHEMA)
