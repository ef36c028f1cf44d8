"""Snapshot stacking and month-end retention.

Daily or weekly extracts pile up quickly; for long-term storage a dated
snapshot table is thinned to the calendar month-ends plus its latest date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.marks import mark, maybe_in

# yyyy-mm-dd, optionally followed by a space or 'T' and a time of day.
DATE_TEXT = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?$"


def parse_date_text(c: Column | str) -> Column:
    """Trimmed ``yyyy-mm-dd`` text (with an optional time) as a date.

    Anything else - other layouts, impossible dates such as month 13, empty
    text - is NULL rather than an error.
    """
    text = F.trim((F.col(c) if isinstance(c, str) else c).cast("string"))
    day = F.regexp_extract(text, DATE_TEXT, 1)
    return F.when(text.rlike(DATE_TEXT), F.try_to_date(day, "yyyy-MM-dd"))


def drop_repeats(rows: DataFrame) -> DataFrame:
    """Keep rows that are equal in every column once.

    Repeats are found on short marks, which are checkpointed; only rows that may
    have copies are shuffled whole.
    """
    marks = mark(rows, rows.columns, "_mark")
    marked = rows.withColumns(marks)
    repeated = marked.groupBy(*marks).count().filter(F.col("count") > 1).select(*marks).checkpoint()
    flagged = maybe_in(marked, repeated, list(marks), "_again")
    once = flagged.filter(~F.col("_again")).select(*rows.columns)
    return once.unionByName(flagged.filter("_again").select(*rows.columns).dropDuplicates())


def stack_snapshots(current: DataFrame, historic: DataFrame, dedupe_historic: bool = True) -> DataFrame:
    """Put the newest snapshot on top of the historic ones, matched by name.

    Exact repeats are removed from the historic side only; the current rows
    are kept as delivered. Skip that step (``dedupe_historic=False``) when a
    later step removes duplicates anyway, to save a shuffle.
    """
    hist = drop_repeats(historic) if dedupe_historic else historic
    return current.unionByName(hist).select(*current.columns)


def split_latest(snapshots: DataFrame, date_col: str = "snapshot_date") -> tuple[DataFrame, DataFrame]:
    """Rows of the greatest date, and all other rows (NULL dates included).

    The greatest date is a one-row aggregate joined back on the date with a
    broadcast, so the split stays a single lazy plan with no value passing
    through the driver.
    """
    top = F.broadcast(snapshots.agg(F.max(date_col).alias("_top")))
    tagged = snapshots.join(top, F.col(date_col) == F.col("_top"), "left")
    is_top = F.col("_top").isNotNull()
    cols = snapshots.columns
    return tagged.filter(is_top).select(*cols), tagged.filter(~is_top).select(*cols)


def retain_month_ends(df: DataFrame, date_col: str = "Effective_Date") -> DataFrame:
    """Keep rows dated on a calendar month-end or on the latest date.

    The date column is parsed from text first; rows whose date is NULL are
    dropped, exact repeats appear once. A month whose last day has no rows
    contributes nothing. Applying the step to its own output changes nothing.
    """
    dated = df.withColumn(date_col, parse_date_text(date_col) if dict(df.dtypes)[date_col] == "string" else F.col(date_col).cast("date"))
    dated = dated.filter(F.col(date_col).isNotNull())
    top = F.broadcast(dated.agg(F.max(date_col).alias("_latest")))
    d = F.col(date_col)
    tagged = dated.join(top, d == F.col("_latest"), "left")
    kept = tagged.filter((F.last_day(d) == d) | F.col("_latest").isNotNull())
    return kept.select(*df.columns).dropDuplicates()
