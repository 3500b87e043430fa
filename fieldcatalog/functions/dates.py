"""Parsing of dates written as text in mixed formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted spellings: (full-match pattern, Spark datetime format). Numbers are
# zero-padded; two-digit years are taken as 20yy.
DATE_FORMATS = [
    (r"^\d{4}-\d{2}-\d{2}$", "yyyy-MM-dd"),
    (r"^\d{2}/\d{2}/\d{4}$", "dd/MM/yyyy"),
    (r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$", "yyyy-MM-dd HH:mm:ss"),
    (r"^\d{2}-\d{2}-\d{2}$", "dd-MM-yy"),
    (r"^\d{8}$", "yyyyMMdd"),
]


def parse_mixed_date(c: str | Column) -> Column:
    """Date of a text value in one of ``DATE_FORMATS``; null when the value
    matches none of them or names an impossible calendar date.

    ``try_to_timestamp`` keeps the parse on the JVM and returns null instead of
    failing on impossible dates such as 2024-02-30.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(
        *[
            F.when(col.rlike(pattern), F.to_date(F.try_to_timestamp(col, F.lit(fmt))))
            for pattern, fmt in DATE_FORMATS
        ]
    )
