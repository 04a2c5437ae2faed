"""Text predicates and conversions on raw registry values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One or more ASCII letters and nothing else; \z so a trailing newline fails.
ALPHABETIC = r"\A[A-Za-z]+\z"
# A share-capital amount written with a decimal comma, e.g. 81862,00.
DECIMAL_COMMA = r"\A-?[0-9]+(,[0-9]+)?\z"


def alphabetic(c: Column | str) -> Column:
    """True when the value is one or more ASCII letters only (NULL is false)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.rlike(ALPHABETIC), F.lit(False))


def state_rejection_reason(c: Column | str) -> Column:
    """Why a state value fails `alphabetic`; NULL when it passes."""
    c = F.col(c) if isinstance(c, str) else c
    return (
        F.when(c.isNull(), "null")
        .when(c == "", "empty")
        .when(c.rlike(r"\A[0-9]+\z"), "digits")
        .when(c.rlike(r"[ \t\r\n]"), "whitespace")
        .when(~c.rlike(ALPHABETIC), "other")
    )


def decimal_comma(c: Column | str, precision: int = 18, scale: int = 2) -> Column:
    """'1000,50' to 1000.50 as a decimal; malformed or out of range gives NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(
        c.rlike(DECIMAL_COMMA),
        F.regexp_replace(c, ",", ".").try_cast(f"decimal({precision},{scale})"),
    )
