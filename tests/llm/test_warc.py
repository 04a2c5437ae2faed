"""Archives read back, and histories in global order."""

import hashlib
import random
from datetime import UTC, datetime

import pytest

from regstack.llm import warc

SCHEMA = "page_id bigint, url string, captured_at timestamp, html string, digest string"


def _captures():
    same = "same page \r\n\r\nWARC/1.1\r\n é " * 60
    rows = [(i, f"http://www.b.example.com/{i % 3}?q={i % 2}", datetime(2024, 1, 1 + i % 5, tzinfo=UTC), same, "x") for i in range(40)]
    rows += [
        (50, None, None, None, None),
        (51, "http://a.example.com/x y\r\nWARC-Type: none", datetime(2024, 1, 1, tzinfo=UTC), "short", None),
        (52, "http://[broken", datetime(2024, 1, 1, tzinfo=UTC), "short", None),
        (53, "HTTP://A.example.com/", datetime(2023, 1, 1, tzinfo=UTC), "z" * 3_000_000, None),
        (None, "http://a.example.com/", datetime(2022, 1, 1, tzinfo=UTC), "no id", None),
        (39, "http://again.example.com/", datetime(2022, 1, 1, tzinfo=UTC), same, None),
    ]
    random.Random(2).shuffle(rows)
    return rows


def test_round_trip_in_order(spark, scratch, monkeypatch):
    monkeypatch.setattr(warc, "RECORDS_PER_ARCHIVE", 7)
    monkeypatch.setattr(warc, "CAPTURES_PER_RANGE", 12)
    rows = _captures()
    warc.write_archives(spark.createDataFrame(rows, SCHEMA).repartition(3), f"{scratch}/archives")
    found = warc.capture_histories(warc.read_captures(spark, f"{scratch}/archives")).collect()
    expected = []
    for page, _, _, html, _ in rows:
        payload = (html or "").encode()
        copies = [p for p, _, _, h, _ in rows if h == html and p is not None]
        revisit = len(payload) >= 1000 and page != max(copies)
        kind = ("revisit", max(copies)) if revisit else ("response", None)
        expected.append((page, len(payload), hashlib.sha1(payload).hexdigest(), *kind))
    assert sorted(((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in found), key=str) == sorted(expected, key=str)
    order = [(r.url_key, r.captured_at is not None, r.captured_at, r.page_id or -1) for r in found]
    assert order == sorted(order)
    assert {r.archive for r in found}.__len__() > 3


def test_no_captures(spark, scratch):
    warc.write_archives(spark.createDataFrame([], SCHEMA), f"{scratch}/none")
    assert warc.capture_histories(warc.read_captures(spark, f"{scratch}/none")).count() == 0


def test_damage_is_noticed():
    whole = b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    assert [(at, block) for at, _, block in warc.parse_archive(whole * 2)] == [(0, b"hello"), (len(whole), b"hello")]
    with pytest.raises(ValueError, match="no complete"):
        list(warc.parse_archive(whole[:-6]))


@pytest.mark.parametrize("k", [0, 1, 2, 3, 7, 8])
def test_merge_of_runs(k):
    numbers = random.Random(k)
    runs = [
        sorted([("k", None, numbers.randrange(20), "", "", None, 0, "", f"a{r}", i) for i in range(numbers.randrange(9))], key=warc._order)
        for r in range(k)
    ]
    assert list(warc.merge_runs(runs)) == sorted((row for run in runs for row in run), key=warc._order)


def test_times_are_exact_in_any_time_zone(spark, scratch):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        micros = [0, -1, 1_700_000_000_123_456, 1_518_915_600_000_000, 1_518_919_200_000_001]  # two around a change of clocks
        times = spark.createDataFrame(list(enumerate(micros)), "page_id bigint, t bigint")
        captures = times.selectExpr("page_id", "'http://a.test/' url", "timestamp_micros(t) captured_at", "'' html")
        warc.write_archives(captures, f"{scratch}/zoned")
        found = warc.read_captures(spark, f"{scratch}/zoned").selectExpr("page_id", "unix_micros(captured_at) t").collect()
        assert sorted(tuple(r) for r in found) == list(enumerate(micros))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
