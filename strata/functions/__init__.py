"""Column expressions shared by the operators."""

from strata.functions.exprs import (
    growth_pct,
    parse_plain_number,
    ratio,
    relative_change,
    rows_equal,
    trend,
    zero_if_null,
)

__all__ = [
    "growth_pct",
    "parse_plain_number",
    "ratio",
    "relative_change",
    "rows_equal",
    "trend",
    "zero_if_null",
]
