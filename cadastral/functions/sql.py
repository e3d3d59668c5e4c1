"""Plain-SQL (DuckDB dialect) statements of the scalar readings.

They state the same readings as :mod:`cadastral.functions.scalars` in SQL,
so that the SQL statements kept beside each operator can be written
against the raw tables and run on an independent engine as a check of the
Spark code.
"""

from __future__ import annotations

_PAD = r"[\x00-\x20\x7f]*"


def lenient_int_sql(x: str) -> str:
    """SQL for the lenient integer reading of expression ``x``."""
    full = rf"^{_PAD}[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*){_PAD}$"
    head = rf"^{_PAD}([+-]?)([0-9]*)"
    return (
        f"(CASE WHEN regexp_matches({x}, '{full}') THEN TRY_CAST("
        f"regexp_extract({x}, '{head}', 1) || '0' || regexp_extract({x}, '{head}', 2)"
        f" AS INTEGER) END)"
    )


def decimal_comma_sql(x: str) -> str:
    """SQL for the decimal-comma reading of expression ``x``."""
    s = rf"regexp_replace(replace({x}, ',', '.'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
    num = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?$"
    return (
        f"(CASE WHEN lower({s}) IN ('nan', '+nan', '-nan') THEN CAST('NaN' AS DOUBLE)"
        f" WHEN lower({s}) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('inf' AS DOUBLE)"
        f" WHEN lower({s}) IN ('-inf', '-infinity') THEN CAST('-inf' AS DOUBLE)"
        f" WHEN regexp_matches({s}, '{num}')"
        f" THEN TRY_CAST(regexp_replace({s}, '[dDfF]$', '') AS DOUBLE) END)"
    )


def foreign_sql(x: str, n: int = 3) -> str:
    """SQL for "the code reads as ``n``", never NULL."""
    return f"coalesce({lenient_int_sql(x)} = {n}, false)"
