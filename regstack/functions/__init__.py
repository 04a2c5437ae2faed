"""Column expressions shared by the jobs: dates, months, codes and text checks."""

from regstack.functions.dates import (
    check_month,
    date_key,
    month_end,
    month_start,
    next_month,
    parse_compact_date,
    previous_month,
    previous_month_str,
    next_month_str,
    valid_month,
)
from regstack.functions.text import (
    alphabetic,
    decimal_comma,
    state_rejection_reason,
)

__all__ = [
    "alphabetic",
    "check_month",
    "date_key",
    "decimal_comma",
    "month_end",
    "month_start",
    "next_month",
    "next_month_str",
    "parse_compact_date",
    "previous_month",
    "previous_month_str",
    "state_rejection_reason",
    "valid_month",
]
