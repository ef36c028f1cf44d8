"""Shares, bridges and period comparisons over payroll sums.

These operators work on *measure sums*: one row per group (pay year,
scenario, segment) holding the summed costs, hours and FTE, as returned by
:func:`measure_sums` or by the hiring projection. Sums are tiny compared
with the lines, so the long-form reshaping, running totals and period joins
here cost next to nothing; the one pass over the lines is the aggregation
that produced the sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.exprs import growth_pct, ratio, relative_change, trend
from strata.operators import payroll as P
from strata.operators.reports import HOUR_COLUMNS, band_group, hours_from_sums, selection_sums

BY = ("period",)
SUMMED = P.COSTS + ("fte", "planned_hours", "actual_hours", "overtime_hours") + P.ABSENCES


def _sum(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(c), F.lit(0.0)).cast("double")


def measure_sums(lines: DataFrame, by=BY) -> DataFrame:
    """Summed costs, hours and FTE per group, with the line count."""
    return lines.groupBy(*by).agg(*[_sum(c).alias(c) for c in SUMMED], F.count(F.lit(1)).alias("lines"))


def cost_total(prefix: str = "") -> Column:
    return P.row_cost(prefix)


def _long(df: DataFrame, by, items: list[tuple[str, Column]], name: str, value: str = "amount") -> DataFrame:
    arr = F.array(*[F.struct(F.lit(label).alias(name), expr.cast("double").alias(value)) for label, expr in items])
    return df.select(*by, F.inline(arr))


# ---------------------------------------------------------------- shares


def cost_breakdown(sums: DataFrame, by=BY) -> DataFrame:
    """The eight costs as rows with their percentage of the group's cost."""
    rows = _long(sums.withColumn("_total", cost_total()), [*by, "_total"], [(c, F.col(c)) for c in P.COSTS], "category")
    pct = F.when(F.col("_total") > 0, F.col("amount") / F.col("_total") * 100).otherwise(F.lit(0.0))
    return rows.select(*by, "category", "amount", pct.alias("pct"))


def _mix(sums: DataFrame, by, cols, name: str) -> DataFrame:
    total = F.col(cols[0])
    for c in cols[1:]:
        total = total + F.col(c)
    rows = _long(sums.withColumn("_total", total), [*by, "_total"], [(c, F.col(c)) for c in cols], name)
    share = F.when(F.col("_total") > 0, F.col("amount") / F.col("_total")).otherwise(F.lit(0.0))
    return rows.select(*by, name, "amount", share.alias("share"))


def premium_mix(sums: DataFrame, by=BY) -> DataFrame:
    """Share of each premium type in the group's premiums."""
    return _mix(sums, by, P.PREMIUMS, "premium")


def absence_mix(sums: DataFrame, by=BY) -> DataFrame:
    """Share of sick, holiday and other absence hours in the absence hours."""
    return _mix(sums, by, P.ABSENCES, "absence")


def compensation_mix(averages: DataFrame, by=BY, compat: bool = False) -> DataFrame:
    """Each cost group's share of the average package.

    ``averages`` is :func:`strata.operators.reports.compensation_averages`;
    the five shares of a row sum to 1, and are NULL when the package is 0.
    With ``compat`` the mean line cost joins the five groups as a sixth
    component ``total`` and every share divides by the sum of all six, as
    the original dashboard did: each group's share is halved and ``total``
    takes half.
    """
    keys = [*by, "dimension", "value"]
    parts = [(g, F.col(f"mean_{g}")) for g in P.GROUPS]
    if compat:
        parts.append(("total", F.col("mean_row_cost")))
    total = parts[0][1]
    for _, c in parts[1:]:
        total = total + c
    rows = _long(averages.withColumn("_total", total), [*keys, "_total"], parts, "component", "_mean")
    share = F.when(F.col("_total") != 0, F.col("_mean") / F.col("_total"))
    return rows.select(*keys, "component", share.alias("share"))


# --------------------------------------------------------------- bridges


def _bridge(rows: DataFrame, keys) -> DataFrame:
    """Running totals of the 'add' steps; a 'total' step shows its amount."""
    w = Window.partitionBy(*keys).orderBy("step").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = F.sum(F.when(F.col("kind") == "add", F.col("amount")).otherwise(F.lit(0.0))).over(w)
    out = rows.withColumn("running_total", F.when(F.col("kind") == "total", F.col("amount")).otherwise(running))
    return out.select(*keys, F.col("step").cast("int"), "label", "kind", "amount", "running_total")


def _steps(df: DataFrame, keys, steps: list[tuple[str, str, Column]]) -> DataFrame:
    arr = F.array(
        *[
            F.struct(F.lit(i + 1).alias("step"), F.lit(label).alias("label"), F.lit(kind).alias("kind"), expr.cast("double").alias("amount"))
            for i, (label, kind, expr) in enumerate(steps)
        ]
    )
    return df.select(*keys, F.inline(arr))


def cost_per_fte_bridge(sums: DataFrame, by=BY) -> DataFrame:
    """From base salary to total cost per FTE, one step per component."""
    f = F.col("fte")

    def per(c: Column) -> Column:
        return F.when(f > 0, c / f).otherwise(F.lit(0.0))

    parts = [
        ("base_salary", F.col("base_salary")),
        ("work_conditions_premium", F.col("work_conditions_premium")),
        ("overtime_premium", F.col("overtime_premium")),
        ("bonus_and_profit_sharing", F.col("annual_bonus") + F.col("profit_sharing")),
        ("other_premiums", F.col("other_premiums")),
        ("social_contribution", F.col("social_contribution")),
        ("ltips", F.col("ltips")),
    ]
    steps = [(label, "add", per(expr)) for label, expr in parts] + [("total", "total", per(cost_total()))]
    return _bridge(_steps(sums, by, steps), by)


def attendance_bridge(sums: DataFrame, by=BY) -> DataFrame:
    """Planned hours, plus overtime, minus absence, equals attendance; as
    totals and per FTE (when FTE is positive)."""
    flags = sums.select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("per_fte"))
    scale = F.when(F.col("per_fte") & (F.col("fte") > 0), F.col("fte")).otherwise(F.lit(1.0))
    absence = -(F.col("sick_hours") + F.col("holiday_hours") + F.col("other_absences"))
    attendance = F.col("planned_hours") + F.col("overtime_hours") + absence
    steps = [
        ("planned_hours", "add", F.col("planned_hours") / scale),
        ("overtime_hours", "add", F.col("overtime_hours") / scale),
        ("absence_hours", "add", absence / scale),
        ("attendance_hours", "total", attendance / scale),
    ]
    keys = [*by, "per_fte"]
    return _bridge(_steps(flags, keys, steps), keys)


def utilization_bridge(sums: DataFrame, by=BY) -> DataFrame:
    """Planned hours, plus regular variance and overtime, equals actual hours."""
    variance = F.col("actual_hours") - F.col("planned_hours") - F.col("overtime_hours")
    steps = [
        ("planned_hours", "add", F.col("planned_hours")),
        ("regular_variance", "add", variance),
        ("overtime_hours", "add", F.col("overtime_hours")),
        ("actual_hours", "total", F.col("actual_hours")),
    ]
    return _bridge(_steps(sums, by, steps), by)


# ----------------------------------------------------- period comparison


def _with_previous(sums: DataFrame, by, period: str = "period") -> DataFrame:
    """Join each period's sums to the previous period's (``p_`` prefix).

    Periods without a previous one are left out. With further group columns, a
    group that is absent in one of two periods has zero sums there.
    """
    keys = [c for c in by if c != period]
    amounts = [c for c in sums.columns if c not in (*keys, period)]
    prev = sums.select(*[F.col(c).alias(f"p_{c}") for c in sums.columns])
    cond = F.col(period) == F.col(f"p_{period}") + 1
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"p_{k}"))
    both = sums.join(prev, cond, "full").select(
        F.coalesce(F.col(period), F.col(f"p_{period}") + 1).alias(period),
        *[F.coalesce(k, f"p_{k}").alias(k) for k in keys],
        *[F.coalesce(F.col(c), F.lit(0)).alias(c) for a in amounts for c in (a, f"p_{a}")],
    )
    periods = sums.select(period).distinct()
    follows = periods.select((F.col(period) + 1).alias(period)).join(periods, period, "left_semi")
    return both.join(F.broadcast(follows), period, "left_semi")


def cost_growth(sums: DataFrame, by=BY, period: str = "period") -> DataFrame:
    """Year-over-year change of each cost and of total cost, with a trend."""
    joined = _with_previous(sums, by, period)
    cats = [(c, F.col(f"p_{c}"), F.col(c)) for c in P.COSTS] + [("total_cost", cost_total("p_"), cost_total())]
    arr = F.array(*[F.struct(F.lit(n).alias("category"), o.cast("double").alias("old"), nw.cast("double").alias("new")) for n, o, nw in cats])
    rows = joined.select(*by, F.inline(arr))
    return rows.select(*by, "category", "old", "new", growth_pct("old", "new").alias("growth_pct"), trend("old", "new").alias("trend"))


def premium_deltas(sums: DataFrame, by=BY, period: str = "period") -> DataFrame:
    """Relative change of premiums, overtime hours and premium per overtime
    hour against the previous period, and the point change of premium share."""
    joined = _with_previous(sums, by, period)

    def prem(p: str = "") -> Column:
        return F.col(p + "work_conditions_premium") + F.col(p + "overtime_premium") + F.col(p + "other_premiums")

    def per_hour(p: str = "") -> Column:
        return ratio(F.col(p + "overtime_premium"), F.col(p + "overtime_hours"))

    def share(p: str = "") -> Column:
        return ratio(prem(p), cost_total(p)) * 100

    return joined.select(
        *by,
        relative_change(prem("p_"), prem()).alias("premiums_change"),
        relative_change(F.col("p_overtime_hours"), F.col("overtime_hours")).alias("overtime_hours_change"),
        relative_change(per_hour("p_"), per_hour()).alias("premium_per_overtime_hour_change"),
        (share() - share("p_")).alias("share_point_change"),
    )


def two_period_sums(lines: DataFrame, main: int, compare: int, by=(), period: str = "period") -> DataFrame:
    """Sums of a main and a comparison period side by side (``m_``/``c_``).

    Conditional sums over one aggregation, so a group or period without
    lines has zero totals rather than disappearing.
    """
    lines = lines.filter(F.col(period).isin(main, compare))
    cols = []
    for tag, p in (("m_", main), ("c_", compare)):
        for c in SUMMED:
            cols.append(_sum(F.when(F.col(period) == p, F.col(c))).alias(tag + c))
    return lines.groupBy(*by).agg(*cols)


HOUR_METRICS = ("fte",) + HOUR_COLUMNS + ("productivity_pct", "absence_rate_pct")


def _hours_of(two: DataFrame, tag: str, by) -> DataFrame:
    s = two.select(
        *by,
        F.col(tag + "fte").alias("fte"),
        F.col(tag + "planned_hours").alias("planned_hours"),
        F.col(tag + "overtime_hours").alias("overtime_hours"),
        F.col(tag + "sick_hours").alias("sick_hours"),
        F.col(tag + "holiday_hours").alias("holiday_hours"),
        F.col(tag + "other_absences").alias("other_absence_hours"),
    )
    h = hours_from_sums(s, by)
    return h.select(*by, "per_fte", *[F.col(m).alias(tag + m) for m in HOUR_METRICS])


def _paired_hours(lines: DataFrame, main: int, compare: int, metrics, by=()) -> DataFrame:
    two = two_period_sums(lines, main, compare, by)
    keys = [*by, "per_fte"]
    both = _hours_of(two, "m_", by).join(_hours_of(two, "c_", by), keys)
    arr = F.array(*[F.struct(F.lit(m).alias("metric"), F.col("m_" + m).alias("main_value"), F.col("c_" + m).alias("compare_value")) for m in metrics])
    return both.select(*keys, F.inline(arr))


def hours_growth(lines: DataFrame, main: int, compare: int, by=()) -> DataFrame:
    """Ten hour metrics of two periods with the growth from compare to main."""
    rows = _paired_hours(lines, main, compare, HOUR_METRICS, by)
    return rows.withColumn("growth_pct", growth_pct("compare_value", "main_value"))


# KPIs judged by kpi_variance and whether a rise is good (None: neutral).
KPI_POLARITY = {
    "fte": None,
    "planned_hours": True,
    "attendance_hours": True,
    "productivity_pct": True,
    "overtime_hours": False,
    "absence_hours": False,
    "absence_rate_pct": False,
}


def kpi_variance(lines: DataFrame, main: int, compare: int, by=()) -> DataFrame:
    """Change of each hour KPI from compare to main, judged good or bad by the
    KPI's polarity; FTE changes are neutral and no change is 'unchanged'."""
    rows = _paired_hours(lines, main, compare, list(KPI_POLARITY), by)
    change = F.col("main_value") - F.col("compare_value")
    up_good = F.col("metric").isin([m for m, p in KPI_POLARITY.items() if p is True])
    down_good = F.col("metric").isin([m for m, p in KPI_POLARITY.items() if p is False])
    verdict = (
        F.when(F.col("change") == 0, F.lit("unchanged"))
        .when(F.col("metric") == "fte", F.lit("neutral"))
        .when((up_good & (F.col("change") > 0)) | (down_good & (F.col("change") < 0)), F.lit("good"))
        .otherwise(F.lit("bad"))
    )
    out = rows.withColumn("change", change).withColumn("change_pct", growth_pct("compare_value", "main_value"))
    return out.withColumn("verdict", verdict)


def segment_cost_growth(lines: DataFrame, main: int, compare: int, segment: str = P.ENTITY) -> DataFrame:
    """Cost growth per segment value between two periods; a segment without
    lines in one period counts as zero there."""
    present = lines.filter(F.col(segment).isNotNull())
    two = two_period_sums(present, main, compare, by=[segment])
    cats = [(c, F.col("c_" + c), F.col("m_" + c)) for c in P.COSTS] + [("total_cost", cost_total("c_"), cost_total("m_"))]
    arr = F.array(*[F.struct(F.lit(n).alias("category"), o.alias("old"), nw.alias("new")) for n, o, nw in cats])
    rows = two.select(segment, F.inline(arr))
    return rows.select(segment, "category", "old", "new", growth_pct("old", "new").alias("growth_pct"), trend("old", "new").alias("trend"))


def segment_year_comparison(lines: DataFrame, main: int, compare: int, period: str = "period") -> DataFrame:
    """Costs, premiums and overtime of two periods for every entity, band group
    and collar selection (NULL: all lines); a period without lines is zero."""
    dims = {P.ENTITY: F.col(P.ENTITY), "band_group": band_group(), P.COLLAR: F.col(P.COLLAR)}
    premiums = F.col(P.PREMIUMS[0]) + F.col(P.PREMIUMS[1]) + F.col(P.PREMIUMS[2])
    amounts = {c: F.col(c) for c in P.COSTS}
    amounts |= {"total_cost": cost_total(), "total_premiums": premiums, "overtime_hours": F.col("overtime_hours")}
    sides = {"new_": main, "old_": compare}
    measures = {s + n: F.when(F.col(period) == p, c).otherwise(F.lit(0.0)) for s, p in sides.items() for n, c in amounts.items()}
    sums = selection_sums(lines.filter(F.col(period).isin(main, compare)), dims, measures)

    def metric(name: str, value) -> Column:
        return F.struct(F.lit(name).alias("metric"), value("old_").alias("old"), value("new_").alias("new"))

    items = [metric(n, lambda s, n=n: F.col(s + n)) for n in amounts]
    items.append(metric("premium_per_overtime_hour", lambda s: ratio(s + "overtime_premium", s + "overtime_hours")))
    items.append(metric("premium_share_pct", lambda s: ratio(s + "total_premiums", s + "total_cost") * 100))
    rows = sums.select(*dims, F.inline(F.array(*items)))
    return rows.withColumn("change", F.col("new") - F.col("old")).withColumn("growth_pct", growth_pct("old", "new"))


def cost_drivers(lines: DataFrame, main: int, compare: int, by=(P.ENTITY, P.BAND, P.LOCATION)) -> DataFrame:
    """Split each segment's cost change from ``compare`` to ``main`` into three
    effects that add up to it.

    ``size_effect`` is what the segment would have changed by, had it grown like
    the whole workforce; ``mix_effect`` comes from growing faster or slower than
    that; ``rate_effect`` from another cost per FTE. A segment that is new is
    valued at its own cost per FTE. Sums are rounded to a millionth and smaller
    effects are none, so amounts that cancel are exactly 0.
    """
    years = {"old": compare, "new": main}
    sums = {
        f"{tag}_{name}": F.round(F.coalesce(F.sum(F.when(F.col("period") == year, F.col(c))), F.lit(0.0)), 6)
        for name, c in (("cost", "row_cost"), ("fte", "fte"))
        for tag, year in years.items()
    }
    segments = lines.filter(F.col("period").isin(main, compare)).groupBy(*by).agg(*[c.alias(n) for n, c in sums.items()])
    total = segments.agg(F.sum("old_fte").alias("_old"), F.sum("new_fte").alias("_new"))
    growth = total.select(F.when(F.col("_old") != 0, F.col("_new") / F.col("_old")).otherwise(F.lit(1.0)).alias("_g"))
    old, new, g = F.col("old_cost"), F.col("new_cost"), F.col("_g")
    had, has = F.col("old_fte") > 0, F.col("new_fte") > 0
    # The new FTE at the old cost per FTE.
    expected = F.when(had, old * (F.col("new_fte") / F.col("old_fte"))).when(has, new).otherwise(F.lit(0.0))
    effects = {"size_effect": (g - 1) * old, "mix_effect": expected - g * old, "rate_effect": new - expected}
    settled = [F.when(F.abs(e) < 5e-7, F.lit(0.0)).otherwise(e).alias(n) for n, e in effects.items()]
    # The growth is a single row.
    return segments.join(F.broadcast(growth)).select(*by, *sums, *settled)
