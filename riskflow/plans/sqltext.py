"""Fragments shared by the DuckDB twins of the jobs.

DuckDB does not recognise every NaN bit pattern stored in Parquet as NaN
(``isnan`` can be false and comparisons treat it as a large number), so the
twins test for NaN and infinities on the value's text form.
"""

from __future__ import annotations


def sql_isnan(c: str) -> str:
    return f"(lower(CAST({c} AS VARCHAR)) LIKE '%nan%')"


def sql_finite(c: str) -> str:
    text = f"lower(CAST({c} AS VARCHAR))"
    return f"({c} IS NOT NULL AND {text} NOT LIKE '%nan%' AND {text} NOT LIKE '%inf%')"


def sql_non_finite(c: str) -> str:
    return f"({c} IS NOT NULL AND NOT {sql_finite(c)})"
