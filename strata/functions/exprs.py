"""Column expressions used across the operators.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none needs a Python UDF. Spark runs with ANSI
mode on, so divisions are guarded explicitly instead of relying on NULL or
infinity falling out of the arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional point and digits.
PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(a: Column | str, b: Column | str) -> Column:
    """``a / b`` when ``b > 0``, else 0."""
    a, b = _col(a), _col(b)
    return F.when(b > 0, a.cast("double") / b.cast("double")).otherwise(F.lit(0.0))


def zero_if_null(c: Column | str) -> Column:
    """The value as a double, with NULL turned into 0."""
    return F.coalesce(_col(c).cast("double"), F.lit(0.0))


def parse_plain_number(c: Column | str) -> Column:
    """Read trimmed text as a plain decimal number; anything else gives 0.

    Thousands separators, words such as ``n/a`` and empty text are not
    numbers, so they count as 0 like a missing amount.
    """
    text = F.trim(_col(c).cast("string"))
    return F.when(text.rlike(PLAIN_NUMBER), text.try_cast("double")).otherwise(F.lit(0.0))


def growth_pct(old: Column | str, new: Column | str) -> Column:
    """Percent growth from ``old`` to ``new``.

    ``(new - old) / old * 100``; from a zero base it is 0 when ``new`` is also
    0 and +infinity otherwise, even for a fall below zero.
    """
    old, new = _col(old).cast("double"), _col(new).cast("double")
    return (
        F.when(old != 0, (new - old) / old * 100.0)
        .when(new == 0, F.lit(0.0))
        .otherwise(F.lit(float("inf")))
    )


def relative_change(old: Column | str, new: Column | str) -> Column:
    """``new / old - 1``; 0 when both are 0 and +infinity when only old is 0."""
    old, new = _col(old).cast("double"), _col(new).cast("double")
    return (
        F.when(old != 0, new / old - 1.0)
        .when(new == 0, F.lit(0.0))
        .otherwise(F.lit(float("inf")))
    )


def trend(old: Column | str, new: Column | str) -> Column:
    """``from_zero``, ``up``, ``down`` or ``flat`` for a move from old to new."""
    old, new = _col(old), _col(new)
    return (
        F.when((old == 0) & (new != 0), F.lit("from_zero"))
        .when(new > old, F.lit("up"))
        .when(new < old, F.lit("down"))
        .otherwise(F.lit("flat"))
    )


def rows_equal(left: list[Column], right: list[Column]) -> Column:
    """NULL-safe equality of two column lists, NULL matching NULL."""
    if not left:
        return F.lit(True)
    # Structs compare only with matching field names, so name fields by position.
    lhs = F.struct(*[c.alias(f"f{i}") for i, c in enumerate(left)])
    rhs = F.struct(*[c.alias(f"f{i}") for i, c in enumerate(right)])
    return lhs.eqNullSafe(rhs)
