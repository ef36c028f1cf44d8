"""Payroll aggregate reports.

Every report takes prepared payroll lines (see
:func:`strata.operators.payroll.prepare_lines` and ``add_row_costs``) and is
one grouped aggregation: Spark sums each partition before the shuffle, so
only one partial row per group and task crosses the network however skewed
the segments are. ``by`` names the grouping columns that every row of a
report is computed for (the pay year by default); a report that ranks or
shares within a group does so within ``by``.

Group values compare exactly: ``'bv'`` and ``'BV '`` are bands of their own,
and lines whose group value is NULL are left out of that group's rows (but
stay in overall totals).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.exprs import ratio
from strata.operators import payroll as P

BY = ("period",)

# Dimensions of the segment summaries: report name -> column.
SUMMARY_DIMENSIONS = {"entity": P.ENTITY, "collar": P.COLLAR, "location": P.LOCATION}
MIX_DIMENSIONS = {"entity": P.ENTITY, "band": P.BAND}


def _sum(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(c), F.lit(0.0)).cast("double")


def by_dimension(lines: DataFrame, dims: dict[str, str], cols: list[str], keep_null_keys: bool = False) -> DataFrame:
    """One row per line and dimension with a non-NULL value: ``dimension``,
    ``value`` and the requested columns. The partial aggregation that follows
    runs in the same stage, so the expansion never reaches the shuffle.

    Lines whose value is NULL are left out of the groups, while totals over
    all lines include them; ``keep_null_keys`` keeps them as a NULL group.
    """
    pairs = F.array(*[F.struct(F.lit(name).alias("dimension"), F.col(col).alias("value")) for name, col in dims.items()])
    out = lines.select(*cols, F.inline(pairs))
    return out if keep_null_keys else out.filter(F.col("value").isNotNull())


# ------------------------------------------------------------------ totals


def cost_totals(lines: DataFrame, by=BY) -> DataFrame:
    """The twenty headline totals per group.

    Column sums of the costs, hours and FTE; absence cost at the daily base
    rate; premiums, absence hours and total cost (absence cost excluded);
    ``fte_costs`` is total cost per FTE. ``total_bonuses`` is the annual
    bonus only; profit sharing has its own total.
    """
    sums = lines.groupBy(*by).agg(
        _sum("base_salary").alias("total_base_salary"),
        _sum("overtime_premium").alias("total_overtime_premium_cost"),
        _sum("work_conditions_premium").alias("total_work_conditions_premium_cost"),
        _sum("other_premiums").alias("total_other_specific_premiums_cost"),
        _sum("annual_bonus").alias("total_bonuses"),
        _sum("profit_sharing").alias("total_profit_sharing"),
        _sum("social_contribution").alias("total_social_contributions"),
        _sum("ltips").alias("total_ltips"),
        _sum("fte").alias("total_fte"),
        _sum("planned_hours").alias("total_planned_hours"),
        _sum("actual_hours").alias("total_actual_hours"),
        _sum("sick_hours").alias("total_sick_hours"),
        _sum("holiday_hours").alias("total_holiday_hours"),
        _sum("other_absences").alias("total_other_absences_hours"),
        _sum(P.absence_cost()).alias("total_absence_costs"),
        _sum("overtime_hours").alias("total_overtime_hours"),
    )
    return with_derived_totals(sums)


def with_derived_totals(sums: DataFrame) -> DataFrame:
    """Premiums, absence hours, total cost and cost per FTE from column sums."""
    premiums = F.col("total_overtime_premium_cost") + F.col("total_work_conditions_premium_cost") + F.col("total_other_specific_premiums_cost")
    absence = F.col("total_sick_hours") + F.col("total_holiday_hours") + F.col("total_other_absences_hours")
    cost = (
        F.col("total_base_salary")
        + premiums
        + F.col("total_bonuses")
        + F.col("total_social_contributions")
        + F.col("total_profit_sharing")
        + F.col("total_ltips")
    )
    out = sums.withColumns({"total_premiums": premiums, "total_all_absence_hours": absence, "total_cost": cost})
    return out.withColumn("fte_costs", ratio("total_cost", "total_fte"))


def absence_costs(lines: DataFrame, by=BY, days: int = P.WORKING_DAYS, hours: int = P.HOURS_PER_DAY) -> DataFrame:
    """Absence hours, their cost at the daily base rate and that cost as a
    percentage of base salary."""
    agg = lines.groupBy(*by).agg(
        _sum(P.absence_cost(days, hours)).alias("absence_cost"),
        _sum(P.absence_hours()).alias("absence_hours"),
        _sum("base_salary").alias("_base"),
    )
    return agg.select(*by, "absence_cost", "absence_hours", (ratio("absence_cost", "_base") * 100).alias("absence_cost_pct_of_base"))


def _month_costs(date_col: str, period_col: str) -> dict[str, Column]:
    """What a line costs in each month of its period's year."""
    counted = F.year(date_col) == F.col(period_col)
    return {f"_m{m}": F.when(counted & (F.month(date_col) == m), F.col("row_cost")).otherwise(0.0) for m in range(1, 13)}


def _month_rows(sums: DataFrame, period_col: str, by) -> DataFrame:
    months = [F.struct(F.lit(m).alias("month"), F.col(f"_m{m}").alias("monthly_cost")) for m in range(1, 13)]
    return sums.select(F.col(period_col).cast("int").alias("year"), *by, F.inline(F.array(*months)))


def monthly_costs(lines: DataFrame, date_col: str = "pay_date", period_col: str = "period", by=()) -> DataFrame:
    """Total line cost per calendar month of each pay year, all twelve months,
    for each group of ``by``.

    A line counts in month m of year Y when its period is Y and it was paid
    in that month of Y; lines without a pay date or paid outside their
    period's year count nowhere. Months without lines are 0.
    """
    if date_col not in lines.columns:
        raise ValueError(f"payroll has no {date_col} column")
    costs = _month_costs(date_col, period_col)
    sums = lines.groupBy(period_col, *by).agg(*[_sum(c).alias(m) for m, c in costs.items()])
    return _month_rows(sums, period_col, by)


def segment_monthly_costs(lines: DataFrame, date_col: str = "pay_date", period_col: str = "period") -> DataFrame:
    """:func:`monthly_costs` for every entity, band group and collar selection
    with a line in the year (NULL: all lines)."""
    dims = {P.ENTITY: F.col(P.ENTITY), "band_group": band_group(), P.COLLAR: F.col(P.COLLAR)}
    sums = selection_sums(lines, dims, _month_costs(date_col, period_col), (period_col,))
    return _month_rows(sums, period_col, list(dims))


def derived_overtime(lines: DataFrame, by=BY) -> DataFrame:
    """Overtime implied by actual hours beyond planned, beside recorded overtime."""
    beyond = F.greatest(F.lit(0.0), F.col("actual_hours") - F.col("planned_hours"))
    return lines.groupBy(*by).agg(
        _sum(beyond).alias("derived_overtime_hours"), _sum("overtime_hours").alias("recorded_overtime_hours")
    )


def efficiency_ratios(lines: DataFrame, by=BY) -> DataFrame:
    """Cost per planned and per actual hour, overtime shares of actual hours
    (recorded and derived) and absence cost as a share of base salary."""
    return _efficiency(lines.groupBy(*by).agg(*[_sum(c).alias(n) for n, c in _efficiency_sums().items()]), by)


def _efficiency_sums() -> dict[str, Column]:
    return {
        "cost": F.col("row_cost"),
        "planned": F.col("planned_hours"),
        "actual": F.col("actual_hours"),
        "overtime": F.col("overtime_hours"),
        "derived": F.greatest(F.lit(0.0), F.col("actual_hours") - F.col("planned_hours")),
        "absence_cost": P.absence_cost(),
        "base": F.col("base_salary"),
    }


def _efficiency(sums: DataFrame, by) -> DataFrame:
    return sums.select(
        *by,
        ratio("cost", "planned").alias("cost_per_planned_hour"),
        ratio("cost", "actual").alias("cost_per_actual_hour"),
        (ratio("overtime", "actual") * 100).alias("overtime_pct_of_actual"),
        (ratio("derived", "actual") * 100).alias("derived_overtime_pct_of_actual"),
        (ratio("absence_cost", "base") * 100).alias("absence_cost_pct_of_base"),
    )


# ------------------------------------------------------------- segments


def dimension_summary(lines: DataFrame, by=BY, dims: dict[str, str] = SUMMARY_DIMENSIONS, keep_null_keys: bool = False) -> DataFrame:
    """FTE, cost, mean base salary and cost per FTE per dimension value."""
    pairs = by_dimension(lines, dims, [*by, "fte", "row_cost", "base_salary"], keep_null_keys)
    agg = pairs.groupBy(*by, "dimension", "value").agg(
        _sum("fte").alias("fte"), _sum("row_cost").alias("total_cost"), F.avg("base_salary").alias("mean_base_salary")
    )
    return agg.withColumn("cost_per_fte", ratio("total_cost", "fte"))


def location_kpis(lines: DataFrame, by=BY) -> DataFrame:
    """Cost, FTE and cost per FTE per location."""
    agg = lines.filter(F.col(P.LOCATION).isNotNull()).groupBy(*by, P.LOCATION).agg(
        _sum("row_cost").alias("total_cost"), _sum("fte").alias("fte")
    )
    return agg.withColumn("cost_per_fte", ratio("total_cost", "fte"))


def location_staffing(lines: DataFrame, by=BY) -> DataFrame:
    """FTE of each entity within each location."""
    present = F.col(P.LOCATION).isNotNull() & F.col(P.ENTITY).isNotNull()
    return lines.filter(present).groupBy(*by, P.LOCATION, P.ENTITY).agg(_sum("fte").alias("fte"))


def collar_counts(lines: DataFrame, by=BY) -> DataFrame:
    """Number of lines (not FTE) per collar type within each location."""
    present = F.col(P.LOCATION).isNotNull() & F.col(P.COLLAR).isNotNull()
    return lines.filter(present).groupBy(*by, P.LOCATION, P.COLLAR).agg(F.count(F.lit(1)).cast("bigint").alias("lines"))


def band_summary(lines: DataFrame, by=BY) -> DataFrame:
    """FTE, cost and mean line cost per band, ranked by the mean (ties share)."""
    agg = lines.filter(F.col(P.BAND).isNotNull()).groupBy(*by, P.BAND).agg(
        _sum("fte").alias("fte"), _sum("row_cost").alias("total_cost"), F.avg("row_cost").alias("mean_row_cost")
    )
    w = Window.partitionBy(*by).orderBy(F.col("mean_row_cost").desc())
    return agg.withColumn("rank", F.rank().over(w).cast("int"))


def entity_band_costs(lines: DataFrame, by=BY) -> DataFrame:
    """FTE, cost and cost per FTE per (entity, band) pair."""
    present = F.col(P.ENTITY).isNotNull() & F.col(P.BAND).isNotNull()
    agg = lines.filter(present).groupBy(*by, P.ENTITY, P.BAND).agg(_sum("fte").alias("fte"), _sum("row_cost").alias("total_cost"))
    return agg.withColumn("cost_per_fte", ratio("total_cost", "fte"))


def cost_matrix(pairs: DataFrame, entities: list[str], by=BY) -> DataFrame:
    """Cost per FTE as a band x entity matrix: one column per entity, NULL
    where the pair has no lines. ``pairs`` is :func:`entity_band_costs`."""
    return pairs.groupBy(*by, P.BAND).pivot(P.ENTITY, entities).agg(F.first("cost_per_fte"))


def compensation_averages(lines: DataFrame, by=BY, dims: dict[str, str] = MIX_DIMENSIONS, keep_null_keys: bool = False) -> DataFrame:
    """Mean per line of each cost group and of the line cost, by entity or band."""
    pairs = by_dimension(lines, dims, [*by, *P.GROUPS, "row_cost"], keep_null_keys)
    return pairs.groupBy(*by, "dimension", "value").agg(
        *[F.avg(g).alias(f"mean_{g}") for g in P.GROUPS], F.avg("row_cost").alias("mean_row_cost")
    )


def segment_cost_cube(lines: DataFrame, by=BY) -> DataFrame:
    """Headline metrics for every combination of entity, band group and collar
    selection, 'ALL' meaning no filter on that dimension.

    Lines are first summed per (group, entity, band group, collar), a table
    that grows with the number of segments, not lines; the cube of
    selections is then taken over those sums.
    """
    premiums = F.col("work_conditions_premium") + F.col("overtime_premium") + F.col("other_premiums")
    base = lines.groupBy(*by, F.col(P.ENTITY).alias("entity"), band_group().alias("band_group"), F.col(P.COLLAR).alias("collar")).agg(
        F.count(F.lit(1)).alias("lines"),
        _sum("row_cost").alias("total_cost"),
        _sum("fte").alias("total_fte"),
        _sum(premiums).alias("total_premiums"),
        _sum("overtime_hours").alias("overtime_hours"),
    )
    dims = ["entity", "band_group", "collar"]
    cube = base.cube(*by, *dims).agg(
        *[F.sum(c).alias(c) for c in ("lines", "total_cost", "total_fte", "total_premiums", "overtime_hours")],
        *[F.grouping(c).alias(f"_g_{c}") for c in [*by, *dims]],
    )
    keep = F.lit(True)
    for c in by:
        keep = keep & (F.col(f"_g_{c}") == 0)
    for c in dims:
        keep = keep & ((F.col(f"_g_{c}") == 1) | F.col(c).isNotNull())
    out = cube.filter(keep)
    return out.select(
        *by,
        *[F.when(F.col(f"_g_{c}") == 1, F.lit("ALL")).otherwise(F.col(c)).alias(c) for c in dims],
        F.col("lines").cast("bigint"),
        "total_cost",
        "total_fte",
        ratio("total_cost", "total_fte").alias("fte_costs"),
        "total_premiums",
        "overtime_hours",
    )


def segment_sums(lines: DataFrame, by=BY) -> DataFrame:
    """The measures and cost of all lines of a segment in one row.

    It has the columns of the lines it stands for, so a report that only adds
    these up gives the same result from it. Amounts that cancel are exactly 0.
    """
    amounts = ["fte", *P.MEASURES, "row_cost"]
    sums = lines.groupBy(*by, *P.SEGMENTS).agg(
        *[_sum(c).alias(c) for c in amounts], *[_sum(F.abs(c)).alias(f"_abs_{c}") for c in amounts]
    )
    return sums.select(*by, *P.SEGMENTS, *[_settled(c) for c in amounts])


def _settled(name: str) -> Column:
    """A sum, or 0 where only a rounding rest of its amounts is left."""
    return F.when(F.abs(name) <= F.col(f"_abs_{name}") * 1e-12, F.lit(0.0)).otherwise(F.col(name)).alias(name)


def selection_sums(lines: DataFrame, dims: dict[str, Column], measures: dict[str, Column], by=()) -> DataFrame:
    """Sums of ``measures`` for every combination of selections, NULL in a
    dimension meaning all lines. Lines without a value count in those only.

    Lines are summed per segment first, so the cube works on segments. Amounts
    that cancel leave a rounding rest in floating point, which would turn a
    ratio to them into nonsense; a sum below a millionth of a millionth of
    its absolute amounts is 0.
    """
    base = lines.groupBy(*by, *[c.alias(d) for d, c in dims.items()]).agg(
        *[_sum(c).alias(m) for m, c in measures.items()], *[_sum(F.abs(c)).alias(f"_abs_{m}") for m, c in measures.items()]
    )
    cube = base.cube(*by, *dims).agg(
        *[F.sum(c).alias(c) for m in measures for c in (m, f"_abs_{m}")],
        *[F.grouping(c).alias(f"_g_{c}") for c in [*by, *dims]],
    )
    keep = F.lit(True)
    for c in by:
        keep = keep & (F.col(f"_g_{c}") == 0)
    for c in dims:
        keep = keep & ((F.col(f"_g_{c}") == 1) | F.col(c).isNotNull())
    return cube.filter(keep).select(*by, *dims, *map(_settled, measures))


def band_group() -> Column:
    """The band group of a line, NULL for a band in none."""
    return F.coalesce(*[F.when(F.col(P.BAND).isin(list(bands)), F.lit(name)) for name, bands in P.BAND_GROUPS.items()])


def segment_efficiency(lines: DataFrame, by=BY) -> DataFrame:
    """The five efficiency ratios for every entity, band and collar selection."""
    dims = {c: F.col(c) for c in (P.ENTITY, P.BAND, P.COLLAR)}
    return _efficiency(selection_sums(lines, dims, _efficiency_sums(), by), [*by, *dims])


# ------------------------------------------------------------- overtime


def overtime_summary(lines: DataFrame, by=BY) -> DataFrame:
    """Overtime hours, estimated overtime cost and cost per overtime hour."""
    est = P.estimate_overtime(lines)
    agg = est.groupBy(*by).agg(_sum("overtime_hours").alias("overtime_hours"), _sum("estimated_overtime_cost").alias("estimated_overtime_cost"))
    return agg.withColumn("cost_per_overtime_hour", ratio("estimated_overtime_cost", "overtime_hours"))


def overtime_by_collar(lines: DataFrame, by=BY) -> DataFrame:
    """Overtime hours per collar and their share of the group's collar total."""
    agg = lines.filter(F.col(P.COLLAR).isNotNull()).groupBy(*by, P.COLLAR).agg(_sum("overtime_hours").alias("overtime_hours"))
    total = F.sum("overtime_hours").over(Window.partitionBy(*by))
    return agg.withColumn("share", ratio(F.col("overtime_hours"), total))


def overtime_hotspots(lines: DataFrame, by=BY) -> DataFrame:
    """Entities with positive estimated overtime cost; the costliest marked."""
    est = P.estimate_overtime(lines.filter(F.col(P.ENTITY).isNotNull()))
    agg = est.groupBy(*by, P.ENTITY).agg(_sum("overtime_hours").alias("overtime_hours"), _sum("estimated_overtime_cost").alias("estimated_overtime_cost"))
    agg = agg.filter(F.col("estimated_overtime_cost") > 0)
    top = F.max("estimated_overtime_cost").over(Window.partitionBy(*by))
    return agg.select(
        *by,
        P.ENTITY,
        "overtime_hours",
        "estimated_overtime_cost",
        ratio("estimated_overtime_cost", "overtime_hours").alias("cost_per_overtime_hour"),
        (F.col("estimated_overtime_cost") == top).alias("is_costliest"),
    )


def top_overtime(lines: DataFrame, k: int = 10, by=BY) -> DataFrame:
    """The ``k`` entities with the most overtime hours per group, positive
    totals only, ties broken by entity name."""
    agg = lines.filter(F.col(P.ENTITY).isNotNull()).groupBy(*by, P.ENTITY).agg(_sum("overtime_hours").alias("overtime_hours"))
    agg = agg.filter(F.col("overtime_hours") > 0)
    w = Window.partitionBy(*by).orderBy(F.col("overtime_hours").desc(), F.col(P.ENTITY).asc())
    ranked = agg.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
    return ranked.select(*by, "rank", P.ENTITY, "overtime_hours")


# ---------------------------------------------------------------- hours


def hours_metrics(lines: DataFrame, by=BY) -> DataFrame:
    """Hour totals and rates, twice per group: as totals and per FTE.

    Attendance is planned + overtime - absence; productivity is attendance
    over planned + overtime; absence rate is absence over planned. Per FTE
    divides the seven hour columns by FTE when it is positive and leaves the
    totals otherwise; FTE and both percentages are the same in both rows.
    """
    s = lines.groupBy(*by).agg(
        _sum("fte").alias("fte"),
        _sum("planned_hours").alias("planned_hours"),
        _sum("overtime_hours").alias("overtime_hours"),
        _sum("sick_hours").alias("sick_hours"),
        _sum("holiday_hours").alias("holiday_hours"),
        _sum("other_absences").alias("other_absence_hours"),
    )
    return hours_from_sums(s, by)


HOUR_COLUMNS = (
    "planned_hours",
    "overtime_hours",
    "sick_hours",
    "holiday_hours",
    "other_absence_hours",
    "absence_hours",
    "attendance_hours",
)


def hours_from_sums(s: DataFrame, by=BY) -> DataFrame:
    absence = F.col("sick_hours") + F.col("holiday_hours") + F.col("other_absence_hours")
    s = s.withColumn("absence_hours", absence)
    s = s.withColumn("attendance_hours", F.col("planned_hours") + F.col("overtime_hours") - F.col("absence_hours"))
    s = s.withColumns(
        {
            "productivity_pct": ratio("attendance_hours", F.col("planned_hours") + F.col("overtime_hours")) * 100,
            "absence_rate_pct": ratio("absence_hours", "planned_hours") * 100,
        }
    )
    flags = s.select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("per_fte"))
    per = F.col("per_fte") & (F.col("fte") > 0)
    scaled = {c: F.when(per, F.col(c) / F.col("fte")).otherwise(F.col(c)) for c in HOUR_COLUMNS}
    return flags.withColumns(scaled).select(*by, "per_fte", "fte", *HOUR_COLUMNS, "productivity_pct", "absence_rate_pct")


def premium_metrics(lines: DataFrame, by=BY) -> DataFrame:
    """Premium totals and parts, premium share of cost and paid premium per
    overtime hour."""
    s = lines.groupBy(*by).agg(
        _sum("work_conditions_premium").alias("work_conditions_premium"),
        _sum("overtime_premium").alias("overtime_premium"),
        _sum("other_premiums").alias("other_premiums"),
        _sum("overtime_hours").alias("overtime_hours"),
        _sum("row_cost").alias("_cost"),
    )
    return premiums_from_sums(s, by)


def premiums_from_sums(s: DataFrame, by) -> DataFrame:
    total = F.col("work_conditions_premium") + F.col("overtime_premium") + F.col("other_premiums")
    s = s.withColumn("total_premiums", total)
    return s.select(
        *by,
        "total_premiums",
        "work_conditions_premium",
        "overtime_premium",
        "other_premiums",
        "overtime_hours",
        (ratio("total_premiums", "_cost") * 100).alias("premium_share_pct"),
        ratio("overtime_premium", "overtime_hours").alias("premium_per_overtime_hour"),
    )


# --------------------------------------------------------- dimension lists


def dimension_values(lines: DataFrame, dims: dict[str, str] | None = None) -> DataFrame:
    """Distinct non-NULL values of each segment column."""
    dims = dims or {"entity": P.ENTITY, "band": P.BAND, "location": P.LOCATION, "collar": P.COLLAR}
    return by_dimension(lines, dims, []).distinct()


def available_bands(rates: DataFrame) -> DataFrame:
    """Bands that have a hiring rate, per entity and location."""
    return rates.select(P.ENTITY, P.LOCATION, P.BAND).distinct()


def location_union(lines: DataFrame, periods: tuple[int, int], period_col: str = "period") -> DataFrame:
    """Distinct locations of two pay years, sorted and flagged by the year they
    occur in."""
    a, b = periods
    seen = lines.filter(F.col(period_col).isin(a, b) & F.col(P.LOCATION).isNotNull())
    return seen.groupBy(P.LOCATION).agg(
        F.max(F.col(period_col) == a).alias(f"in_{a}"), F.max(F.col(period_col) == b).alias(f"in_{b}")
    ).orderBy(P.LOCATION)


# ------------------------------------------------------------ benchmarks


def _overall_cost_per_fte(lines: DataFrame, by) -> DataFrame:
    overall = lines.groupBy(*by).agg(_sum("row_cost").alias("_c"), _sum("fte").alias("_f"))
    return overall.select(*by, ratio("_c", "_f").alias("overall_cost_per_fte"))


def dimension_benchmark(lines: DataFrame, by=BY, dims: dict[str, str] = SUMMARY_DIMENSIONS, keep_null_keys: bool = False) -> DataFrame:
    """Per dimension value: FTE, cost, exact median line cost and cost per FTE,
    beside the group's overall cost per FTE (NULL-valued lines included).

    The median comes from :func:`strata.operators.quantiles.exact_median`,
    which never gathers a whole segment in one task.
    """
    from strata.functions.sizing import join_on_keys
    from strata.operators.quantiles import exact_median

    keys = [*by, "dimension", "value"]
    pairs = by_dimension(lines, dims, [*by, "fte", "row_cost"], keep_null_keys)
    agg = pairs.groupBy(*keys).agg(_sum("fte").alias("fte"), _sum("row_cost").alias("total_cost"))
    med = exact_median(pairs, keys, "row_cost").withColumnRenamed("median", "median_row_cost")
    out = join_on_keys(agg, med, keys, "left").join(_overall_cost_per_fte(lines, by), list(by), "left")
    return out.select(*keys, "fte", "total_cost", "median_row_cost", ratio("total_cost", "fte").alias("cost_per_fte"), "overall_cost_per_fte")


def dimension_benchmark_approx(lines: DataFrame, by=BY, dims: dict[str, str] = SUMMARY_DIMENSIONS, accuracy: int = 100000, keep_null_keys: bool = False) -> DataFrame:
    """As :func:`dimension_benchmark` with an approximate median line cost from
    a bounded-memory quantile sketch (rank error at most n/accuracy).

    The sketch is read at 0.5 and just above it: for an even count those are
    the two middle values, for an odd count both are the middle one, so
    their mean is the median. Groups of fewer than ``accuracy`` lines get
    the exact median; larger ones a value within the sketch's rank error.
    """
    keys = [*by, "dimension", "value"]
    pairs = by_dimension(lines, dims, [*by, "fte", "row_cost"], keep_null_keys)
    # 0.5 + step stays below the next rank up to groups of 1 / (2 * step) lines.
    step = 1e-8
    middle = F.percentile_approx("row_cost", [0.5, 0.5 + step], accuracy)
    out = pairs.groupBy(*keys).agg(
        _sum("fte").alias("fte"),
        _sum("row_cost").alias("total_cost"),
        middle.alias("_mid"),
    )
    return out.select(
        *keys, "fte", "total_cost", ((F.col("_mid")[0] + F.col("_mid")[1]) / 2).alias("approx_median_row_cost")
    )
