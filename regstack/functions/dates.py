"""Date and snapshot-month expressions.

Snapshots are named by 'YYYY-MM' strings. Month arithmetic is done with column
expressions so one job can pair every snapshot with its neighbour, instead of
computing one month at a time on the driver.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

EIGHT_DIGITS = r"\A[0-9]{8}\z"
MONTH_PATTERN = r"\A[0-9]{4}-(0[1-9]|1[0-2])\z"
_MONTH_RE = re.compile(r"[0-9]{4}-(0[1-9]|1[0-2])")


def parse_compact_date(c: Column | str) -> Column:
    """'yyyyMMdd' text to a date; anything but a valid 8-digit date gives NULL.

    Ancient years stay (11090101 is 1109-01-01); the parse never raises,
    whatever the session's ANSI setting.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(EIGHT_DIGITS), F.try_to_date(c, "yyyyMMdd"))


def valid_month(c: Column | str) -> Column:
    """True when the text is 'YYYY-MM' with a month 01-12."""
    c = F.col(c) if isinstance(c, str) else c
    return c.rlike(MONTH_PATTERN)


def month_start(c: Column | str) -> Column:
    """First day of a 'YYYY-MM' snapshot month as a date; NULL when the text is not such a month."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(
        valid_month(c),
        F.make_date(F.substring(c, 1, 4).cast("int"), F.substring(c, 6, 2).cast("int"), F.lit(1)),
    )


def month_end(c: Column | str) -> Column:
    """Last day of a 'YYYY-MM' snapshot month as a date."""
    return F.last_day(month_start(c))


def _shift(c: Column | str, months: int) -> Column:
    return F.date_format(F.add_months(month_start(c), months), "yyyy-MM")


def previous_month(c: Column | str) -> Column:
    """'2024-01' gives '2023-12'. Invalid months fail the task that meets them."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(valid_month(c), _shift(c, -1)).otherwise(
        F.raise_error(F.concat(F.lit("invalid snapshot month: "), F.coalesce(c, F.lit("NULL"))))
    )


def next_month(c: Column | str) -> Column:
    """'2023-12' gives '2024-01'."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(valid_month(c), _shift(c, 1)).otherwise(
        F.raise_error(F.concat(F.lit("invalid snapshot month: "), F.coalesce(c, F.lit("NULL"))))
    )


def check_month(month: str) -> str:
    """Validate a month parameter before any work or write starts."""
    if not isinstance(month, str) or not _MONTH_RE.fullmatch(month):
        raise ValueError(f"month must be 'YYYY-MM' with month 01-12, got {month!r}")
    return month


def previous_month_str(month: str) -> str:
    year, mon = map(int, check_month(month).split("-"))
    return f"{year - 1:04d}-12" if mon == 1 else f"{year:04d}-{mon - 1:02d}"


def next_month_str(month: str) -> str:
    year, mon = map(int, check_month(month).split("-"))
    return f"{year + 1:04d}-01" if mon == 12 else f"{year:04d}-{mon + 1:02d}"


def date_key(d: Column | str) -> Column:
    """Integer yyyyMMdd of a date."""
    d = F.col(d) if isinstance(d, str) else d
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")
