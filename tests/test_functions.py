"""Scalar expressions on edge-case values."""

from __future__ import annotations

import datetime as dt

import pytest

from regstack.functions import (
    alphabetic,
    check_month,
    decimal_comma,
    next_month_str,
    parse_compact_date,
    previous_month,
    previous_month_str,
    state_rejection_reason,
)


def test_compact_dates(spark):
    rows = [
        ("20240229", dt.date(2024, 2, 29)),
        ("11090101", dt.date(1109, 1, 1)),
        ("0", None),
        ("00000000", None),
        ("", None),
        ("20230230", None),
        ("2024011", None),
        ("202401011", None),
        (" 20240101", None),
        ("20240101\n", None),
        (None, None),
    ]
    df = spark.createDataFrame([(r,) for r, _ in rows], "raw string")
    got = [r[0] for r in df.select(parse_compact_date("raw")).collect()]
    assert got == [want for _, want in rows]


def test_state_filter_and_reasons(spark):
    values = ["SP", "sp", "ABC", None, "", "12", "SÃO", "SP ", "SP\n", "BR-SP"]
    df = spark.createDataFrame([(v,) for v in values], "uf string")
    got = df.select(alphabetic("uf").alias("ok"), state_rejection_reason("uf").alias("why")).collect()
    assert [r.ok for r in got] == [True, True, True, False, False, False, False, False, False, False]
    assert [r.why for r in got] == [None, None, None, "null", "empty", "digits", "other", "whitespace", "whitespace", "other"]


def test_previous_month_expression(spark):
    df = spark.createDataFrame([("2023-12",), ("2024-01",), ("2024-02",)], "m string")
    assert [r[0] for r in df.select(previous_month("m")).collect()] == ["2023-11", "2023-12", "2024-01"]


@pytest.mark.parametrize("bad", ["2024-13", "2024-00", "", "2024-1", None])
def test_invalid_month_is_an_error(bad):
    with pytest.raises(ValueError):
        check_month(bad)


def test_invalid_month_fails_in_expressions(spark):
    df = spark.createDataFrame([("2024-13",)], "m string")
    with pytest.raises(Exception):
        df.select(previous_month("m")).collect()


def test_month_strings():
    assert previous_month_str("2024-01") == "2023-12"
    assert next_month_str("2023-12") == "2024-01"


def test_decimal_comma(spark):
    values = ["1000,50", "81862,00", "", None, "1.000,50", "abc", "12", "99999999999999999999,00"]
    df = spark.createDataFrame([(v,) for v in values], "c string")
    got = [r[0] for r in df.select(decimal_comma("c")).collect()]
    from decimal import Decimal

    assert got == [Decimal("1000.50"), Decimal("81862.00"), None, None, None, None, Decimal("12.00"), None]


def test_month_bounds_of_malformed_months_are_null(spark):
    from regstack.functions import month_end, month_start

    df = spark.createDataFrame([("2024-02",), ("2024-13",), ("24-01",), (None,)], "m string")
    got = [tuple(r) for r in df.select(month_start("m"), month_end("m")).collect()]
    assert got == [(dt.date(2024, 2, 1), dt.date(2024, 2, 29)), (None, None), (None, None), (None, None)]
