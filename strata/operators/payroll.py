"""Payroll line preparation: validation, de-duplication, normalisation and
per-line derived amounts.

Payroll lines carry four segment columns (entity, band, location, collar),
eight cost amounts, six hour measures and FTE. Exports repeat some lines
with the same ``row_id``; those copies are identical and count once.
Totals must always see numbers, so missing, NULL or unreadable amounts
become 0. FTE and overtime hours are required as delivered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from strata.functions.exprs import parse_plain_number

ROW_ID = "row_id"
PERIOD = "period"
ENTITY = "entity_function"
BAND = "band"
LOCATION = "location"
COLLAR = "Blue_White_Collar"
SEGMENTS = (ENTITY, BAND, LOCATION, COLLAR)

# The eight cost amounts, in report order.
COSTS = (
    "base_salary",
    "work_conditions_premium",
    "overtime_premium",
    "other_premiums",
    "annual_bonus",
    "profit_sharing",
    "social_contribution",
    "ltips",
)
PREMIUMS = ("work_conditions_premium", "overtime_premium", "other_premiums")
ABSENCES = ("sick_hours", "holiday_hours", "other_absences")
# Hour measures that default to 0 like the costs.
FILLED_HOURS = ("planned_hours", "actual_hours") + ABSENCES
# Measures used as delivered; a payroll without them is rejected.
REQUIRED = ("fte", "overtime_hours")
MEASURES = COSTS + ("planned_hours", "actual_hours", "overtime_hours") + ABSENCES

# The five cost groups of a line and the cost columns each one adds up.
GROUPS = {
    "base": ("base_salary",),
    "premiums": PREMIUMS,
    "bonuses": ("annual_bonus", "profit_sharing"),
    "social": ("social_contribution",),
    "ltips": ("ltips",),
}

# Band groups offered by the segment filter; band names compare exactly.
BAND_GROUPS = {
    "below_biii": ("BZ", "BV", "BIV"),
    "biii_plus": ("BIII", "BII", "undefined"),
}

# Line total that some payrolls bring along.
SUPPLIED = "total_individual_cost"

WORKING_DAYS = 260
HOURS_PER_DAY = 8
OVERTIME_MULTIPLIER = 1.5


def validate_measures(df: DataFrame) -> DataFrame:
    """Reject a payroll whose required measures are missing or not numeric."""
    types = {f.name: f.dataType for f in df.schema.fields}
    for name in REQUIRED:
        if name not in types:
            raise ValueError(f"payroll has no {name} column")
        if not isinstance(types[name], NumericType):
            raise ValueError(f"payroll column {name} is {types[name].simpleString()}, not numeric")
    return df


def dedupe_lines(df: DataFrame) -> DataFrame:
    """Keep one line per ``row_id``; repeated exports are identical copies.

    Copies agree in every column, so adding the pay year and the segments
    to the key keeps the same lines while letting filters on those columns
    pass the de-duplication and reach the Parquet scan.
    """
    keys = [ROW_ID] + [c for c in (PERIOD,) + SEGMENTS if c in df.columns]
    return df.dropDuplicates(keys)


def _amount(df: DataFrame, name: str) -> Column:
    if name not in df.columns:
        return F.lit(0.0)
    if dict(df.dtypes)[name] == "string":
        return parse_plain_number(name)
    return F.coalesce(F.nanvl(F.col(name).cast("double"), F.lit(0.0)), F.lit(0.0))


def normalize_measures(df: DataFrame) -> DataFrame:
    """Zero-fill and coerce the costs and the filled hour measures.

    A missing column becomes 0, NULL and NaN become 0 and text amounts are read as
    plain decimal numbers (anything else is 0). ``fte`` and
    ``overtime_hours`` are cast to double but kept as given otherwise.
    """
    out = {name: _amount(df, name) for name in COSTS + FILLED_HOURS}
    out.update({name: F.col(name).cast("double") for name in REQUIRED})
    return df.withColumns(out)


def prepare_lines(df: DataFrame) -> DataFrame:
    """Validate, de-duplicate and normalise raw payroll lines."""
    return normalize_measures(dedupe_lines(validate_measures(df)))


def row_cost(prefix: str = "") -> Column:
    """Sum of the eight costs of a line."""
    total = F.col(prefix + COSTS[0])
    for c in COSTS[1:]:
        total = total + F.col(prefix + c)
    return total


def group_cost(name: str) -> Column:
    cols = GROUPS[name]
    total = F.col(cols[0])
    for c in cols[1:]:
        total = total + F.col(c)
    return total


def supplied_cost(df: DataFrame) -> Column:
    """The line total that payroll supplies, or the sum of the eight costs for
    lines (or payrolls) without one."""
    if SUPPLIED not in df.columns:
        return row_cost()
    return F.coalesce(F.nanvl(F.col(SUPPLIED).cast("double"), F.lit(None)), row_cost())


def add_row_costs(df: DataFrame) -> DataFrame:
    """Add ``row_cost`` and the five cost groups to normalised lines."""
    return df.withColumns({"row_cost": row_cost(), **{g: group_cost(g) for g in GROUPS}})


def absence_hours() -> Column:
    return F.col(ABSENCES[0]) + F.col(ABSENCES[1]) + F.col(ABSENCES[2])


def absence_cost(days: int = WORKING_DAYS, hours: int = HOURS_PER_DAY) -> Column:
    """Cost of a line's absence hours at its daily base rate."""
    return F.col("base_salary") / days * absence_hours() / hours


def hourly_rate() -> Column:
    """Base salary per planned hour, 0 when no hours are planned."""
    planned = F.col("planned_hours")
    return F.when(planned != 0, F.col("base_salary") / planned).otherwise(F.lit(0.0))


def estimate_overtime(df: DataFrame, multiplier: float = OVERTIME_MULTIPLIER) -> DataFrame:
    """Add the hourly base rate and the estimated cost of the overtime hours."""
    return df.withColumns(
        {
            "hourly_rate": hourly_rate(),
            "estimated_overtime_cost": F.col("overtime_hours") * hourly_rate() * F.lit(multiplier),
        }
    )


def filter_segments(
    df: DataFrame,
    entities=None,
    band_group: str | None = None,
    collar: str | None = None,
    location: str | None = None,
) -> DataFrame:
    """AND the optional segment filters; None or 'ALL' means no filter.

    Values compare exactly (case and spaces matter) and NULL never passes a
    filter that is set.
    """
    cond = F.lit(True)
    if entities and entities != "ALL":
        cond = cond & F.col(ENTITY).isin(list(entities))
    if band_group and band_group != "ALL":
        cond = cond & F.col(BAND).isin(list(BAND_GROUPS[band_group]))
    if collar and collar != "ALL":
        cond = cond & (F.col(COLLAR) == collar)
    if location and location != "ALL":
        cond = cond & (F.col(LOCATION) == location)
    return df.filter(cond)
