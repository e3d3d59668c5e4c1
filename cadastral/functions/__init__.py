"""Scalar column functions used by the refined and indicator layers.

All of them are built from Spark's built-in expressions, so they stay inside
whole-stage code generation and never raise on dirty input, whatever the
session's ANSI setting.
"""

from cadastral.functions.scalars import (
    decimal_comma,
    is_valid_yyyymmdd,
    is_well_formed_key,
    lenient_int,
    person_name,
    snapshot_token,
    numeric_code_equals,
    target_flag,
)

__all__ = [
    "decimal_comma",
    "is_valid_yyyymmdd",
    "is_well_formed_key",
    "lenient_int",
    "numeric_code_equals",
    "person_name",
    "snapshot_token",
    "target_flag",
]
