"""Jobs over the payroll tables: ``payroll_lines``, ``rate_card``,
``hiring_plans`` and ``fx_rates``.

Every report starts from the same prepared lines: one line per ``row_id``,
measures zero-filled and coerced, plus the line cost and its five groups.
Reports are computed for every pay year (and scenario) at once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.exprs import ratio
from strata.operators import compare as C
from strata.operators import history as H
from strata.operators import payroll as P
from strata.operators import planning as J
from strata.operators import reports as R
from strata.operators import reviews as V
from strata.plans import worker
from strata.sources import store
from strata.sources.tables import scan_table

BASE_PERIOD = 2024
COMPARE_PERIOD = 2023
SEGMENT_FILTER = {"entities": ("Operations", "Finance"), "band_group": "below_biii", "collar": "BC"}
LOAD_STORE = "payroll_lines"
RATES_STORE = "rate_card"
DASHBOARD_STORE = "payroll_dashboard"
# Report tables written at once; each write is its own Spark job.
DASHBOARD_WRITERS = 8
MONEY = (
    "total_base_salary",
    "total_premiums",
    "total_bonuses",
    "total_profit_sharing",
    "total_social_contributions",
    "total_ltips",
    "total_cost",
    "total_absence_costs",
    "fte_costs",
)


def raw_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return scan_table(spark, source_dir, "payroll_lines")


def lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Prepared payroll lines with line costs."""
    return P.add_row_costs(P.prepare_lines(raw_lines(spark, source_dir)))


def baseline(prepared: DataFrame, period: int = BASE_PERIOD) -> DataFrame:
    """Measure sums of one pay year; all zeros when the year has no lines."""
    return C.measure_sums(prepared.filter(F.col("period") == period), by=()).withColumn("period", F.lit(period))


def plan_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    rates = scan_table(spark, source_dir, "rate_card")
    plan = scan_table(spark, source_dir, "hiring_plans")
    return J.plan_with_rates(plan, rates)


def _projected(spark: SparkSession, source_dir: str) -> DataFrame:
    return J.projected_sums(baseline(lines(spark, source_dir)), plan_lines(spark, source_dir), BASE_PERIOD)


# ------------------------------------------------------------ preparation


def payroll_normalize(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row id and the fourteen zero-filled, coerced measures of every line."""
    prepared = P.prepare_lines(raw_lines(spark, source_dir))
    return prepared.select(P.ROW_ID, *P.MEASURES)


def payroll_load_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate, de-duplicate and normalise the raw lines and store them as a
    new version of one table partitioned by pay year."""
    raw = raw_lines(spark, source_dir)
    prepared = P.prepare_lines(raw).select(*raw.columns)
    version = store.write_version(spark, store.table_root(spark, LOAD_STORE), prepared, partition_by=["period"])
    return store.read_version(spark, version, schema=prepared.schema).select(*raw.columns)


def payroll_row_costs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line cost and its five cost groups for every line."""
    return lines(spark, source_dir).select(P.ROW_ID, "row_cost", *P.GROUPS)


def payroll_segment_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines of the chosen entities, band group and collar type."""
    chosen = P.filter_segments(P.dedupe_lines(raw_lines(spark, source_dir)), **SEGMENT_FILTER)
    return chosen.select(P.ROW_ID, "period", *P.SEGMENTS)


def payroll_overtime_estimate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly base rate and estimated overtime cost of every line."""
    return P.estimate_overtime(lines(spark, source_dir)).select(P.ROW_ID, "hourly_rate", "estimated_overtime_cost")


# ------------------------------------------------------------------ totals


def payroll_cost_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty headline totals per pay year."""
    return R.cost_totals(lines(spark, source_dir))


def payroll_absence_costs(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.absence_costs(lines(spark, source_dir))


def payroll_monthly_costs(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.monthly_costs(lines(spark, source_dir))


def payroll_derived_overtime(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.derived_overtime(lines(spark, source_dir))


def payroll_efficiency_ratios(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.efficiency_ratios(lines(spark, source_dir))


# ---------------------------------------------------------------- segments


def dimension_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.dimension_summary(lines(spark, source_dir))


def dimension_benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.dimension_benchmark(lines(spark, source_dir))


def dimension_benchmark_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.dimension_benchmark_approx(lines(spark, source_dir))


def location_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.location_kpis(lines(spark, source_dir)).select("period", P.LOCATION, "total_cost", "fte", "cost_per_fte")


def location_staffing(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.location_staffing(lines(spark, source_dir))


def location_collar_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.collar_counts(lines(spark, source_dir))


def band_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.band_summary(lines(spark, source_dir))


def entity_band_costs(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.entity_band_costs(lines(spark, source_dir))


def entity_band_cost_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cost per FTE as a band x entity matrix per pay year, one column per
    entity. The entity list (the matrix width) is read first; it grows with
    the number of entities, not with the lines."""
    return _cost_matrix(R.entity_band_costs(lines(spark, source_dir)))


def _cost_matrix(pairs: DataFrame) -> DataFrame:
    entities = [r[0] for r in pairs.select(P.ENTITY).distinct().orderBy(P.ENTITY).collect()]
    return R.cost_matrix(pairs, entities)


def compensation_averages(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.compensation_averages(lines(spark, source_dir))


def segment_cost_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.segment_cost_cube(lines(spark, source_dir))


def payroll_segment_efficiency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cost per hour, overtime share and absence cost share for every entity,
    band and collar selection of each pay year."""
    return R.segment_efficiency(lines(spark, source_dir))


def segment_year_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """2024 against 2023 for every entity, band group and collar selection."""
    return C.segment_year_comparison(lines(spark, source_dir), BASE_PERIOD, COMPARE_PERIOD)


def payroll_cost_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cost change from 2023 to 2024 by workforce size, mix and cost per FTE,
    for every entity, band and location."""
    return C.cost_drivers(lines(spark, source_dir), BASE_PERIOD, COMPARE_PERIOD)


def payroll_correction_matching(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every correction with the line it reverses."""
    return V.match_corrections(P.dedupe_lines(raw_lines(spark, source_dir)))


def payroll_workforce_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where the 2024 payroll and the worker snapshots disagree, per month and worker."""
    return V.reconcile_workforce(lines(spark, source_dir), worker.snapshots(spark, source_dir), BASE_PERIOD)


def gender_pay_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly base pay of women and men in 2024 per entity and band, and overall."""
    paid = lines(spark, source_dir).filter(F.col("period") == BASE_PERIOD)
    return V.gender_pay_gap(paid, worker.snapshots(spark, source_dir))


def segment_monthly_costs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cost per calendar month for every entity, band group and collar selection."""
    return R.segment_monthly_costs(lines(spark, source_dir))


def supplied_costs(payroll: DataFrame) -> DataFrame:
    """Cost per segment from the line totals that payroll supplies, beside the
    sum of the eight costs; lines without a supplied total count with that."""
    prepared = P.prepare_lines(payroll)
    prepared = prepared.withColumns({"_cost": P.supplied_cost(prepared), "_parts": P.row_cost()})
    dims = {"entity": P.ENTITY, "band": P.BAND, "location": P.LOCATION, "collar": P.COLLAR}
    sums = R.by_dimension(prepared, dims, ["period", "fte", "_cost", "_parts"]).groupBy("period", "dimension", "value").agg(
        F.sum("fte").alias("fte"), F.sum("_cost").alias("total_cost"), F.sum("_parts").alias("component_cost")
    )
    return sums.withColumn("cost_per_fte", ratio("total_cost", "fte"))


def payroll_organisation_costs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payroll cost by the organisation and cost centre that each worker
    belonged to on the pay date, as their latest snapshot by then says.

    Lines are summed per worker and pay date first. These sums and the worker
    states share one window per worker, so no line is joined to all states.
    """
    org = ["Supervisory_Organisation_ID", "Cost_Center_Code"]
    workers = worker.conform(worker.snapshots(spark, source_dir))
    states = H.latest_rows(workers, worker.spec_for(workers), org).select(
        worker.KEY, F.col(worker.DATE).alias("_on"), F.struct(*org).alias("_org")
    )
    paid = lines(spark, source_dir).groupBy(worker.KEY, F.col("pay_date").cast("date").alias("_on"), "period").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("fte").alias("fte"),
        F.sum("overtime_hours").alias("overtime_hours"), F.sum("row_cost").alias("total_cost"),
    )
    # A state on the pay date itself counts, so states come first on each date.
    w = Window.partitionBy(worker.KEY).orderBy("_on", F.col("lines").isNotNull())
    both = paid.unionByName(states, allowMissingColumns=True)
    assigned = both.withColumn("_org", F.last("_org", ignorenulls=True).over(w)).filter(F.col("lines").isNotNull())
    return assigned.groupBy("period", F.col("_org").isNotNull().alias("assigned"), *[F.col(f"_org.{c}").alias(c) for c in org]).agg(
        *[F.sum(c).alias(c) for c in ("lines", "fte", "overtime_hours", "total_cost")]
    )


def rate_card_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recompute the hiring rate card from the 2024 payroll and store it for
    later projections."""
    year = lines(spark, source_dir).filter(F.col("period") == BASE_PERIOD)
    card = J.refreshed_rates(year, scan_table(spark, source_dir, "rate_card"))
    version = store.write_version(spark, store.table_root(spark, RATES_STORE), card)
    return store.read_version(spark, version, schema=card.schema)


# ---------------------------------------------------------------- overtime


def overtime_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.overtime_summary(lines(spark, source_dir))


def overtime_by_collar(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.overtime_by_collar(lines(spark, source_dir))


def overtime_hotspots(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.overtime_hotspots(lines(spark, source_dir))


def top_overtime_entities(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.top_overtime(lines(spark, source_dir), k=10)


def hours_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.hours_metrics(lines(spark, source_dir))


def premium_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.premium_metrics(lines(spark, source_dir))


# ------------------------------------------------------------------ lists


def dimension_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.dimension_values(raw_lines(spark, source_dir))


def available_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.available_bands(scan_table(spark, source_dir, "rate_card"))


def location_union(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.location_union(raw_lines(spark, source_dir), (COMPARE_PERIOD, BASE_PERIOD))


# ----------------------------------------------------- shares and bridges


def _sums(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.measure_sums(lines(spark, source_dir))


def cost_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.cost_breakdown(_sums(spark, source_dir))


def cost_per_fte_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.cost_per_fte_bridge(_sums(spark, source_dir))


def attendance_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.attendance_bridge(_sums(spark, source_dir))


def utilization_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.utilization_bridge(_sums(spark, source_dir))


def premium_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.premium_mix(_sums(spark, source_dir))


def absence_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.absence_mix(_sums(spark, source_dir))


def compensation_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.compensation_mix(R.compensation_averages(lines(spark, source_dir)))


# ------------------------------------------------------------ comparisons


def cost_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.cost_growth(_sums(spark, source_dir))


def premium_deltas(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.premium_deltas(_sums(spark, source_dir))


def hours_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.hours_growth(lines(spark, source_dir), BASE_PERIOD, COMPARE_PERIOD)


def kpi_variance(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.kpi_variance(lines(spark, source_dir), BASE_PERIOD, COMPARE_PERIOD)


def segment_cost_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.segment_cost_growth(lines(spark, source_dir), BASE_PERIOD, COMPARE_PERIOD)


def currency_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each pay year's money totals in every currency of the rate table."""
    totals = R.cost_totals(lines(spark, source_dir))
    totals = totals.select("period", *MONEY)
    converted = J.convert_currency(totals, list(MONEY), scan_table(spark, source_dir, "fx_rates"))
    return converted.select("period", "currency", *MONEY)


# ---------------------------------------------------------------- planning


def hire_projection(spark: SparkSession, source_dir: str) -> DataFrame:
    return J.hire_projection(_projected(spark, source_dir))


def hire_projection_compat(spark: SparkSession, source_dir: str) -> DataFrame:
    return J.hire_projection_compat(baseline(lines(spark, source_dir)), plan_lines(spark, source_dir), BASE_PERIOD)


def hire_unit_costs(spark: SparkSession, source_dir: str) -> DataFrame:
    return J.hire_unit_costs(plan_lines(spark, source_dir))


def projection_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    prepared = lines(spark, source_dir)
    base = baseline(prepared)
    projected = J.projected_sums(base, plan_lines(spark, source_dir), BASE_PERIOD)
    return J.projection_growth(base, projected, BASE_PERIOD)


def scenario_sweep(spark: SparkSession, source_dir: str) -> DataFrame:
    return J.scenario_sweep(baseline(lines(spark, source_dir)), plan_lines(spark, source_dir), period=BASE_PERIOD)


def _monthly_actual(prepared: DataFrame) -> DataFrame:
    months = R.monthly_costs(prepared.filter(F.col("period") == BASE_PERIOD))
    return months.select("month", F.col("monthly_cost").alias("actual_cost"))


def monthly_projection(spark: SparkSession, source_dir: str) -> DataFrame:
    prepared = lines(spark, source_dir)
    plans = plan_lines(spark, source_dir)
    return J.monthly_projection(_monthly_actual(prepared), plans, plans)


def projection_series(spark: SparkSession, source_dir: str) -> DataFrame:
    prepared = lines(spark, source_dir)
    plans = plan_lines(spark, source_dir)
    monthly = J.monthly_projection(_monthly_actual(prepared), plans, plans)
    projected = J.projected_sums(baseline(prepared), plans, BASE_PERIOD)
    return J.projection_series(monthly, projected)


def projected_cost_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.cost_breakdown(_projected(spark, source_dir), by=("scenario_id",))


def projected_premium_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return _projected_premiums(_projected(spark, source_dir))


def projected_absence_costs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Absence cost and its share of base salary in each scenario's year."""
    prepared = lines(spark, source_dir).filter(F.col("period") == BASE_PERIOD)
    absence = R.absence_costs(prepared, by=()).withColumn("period", F.lit(BASE_PERIOD))
    projected = J.projected_sums(baseline(prepared), plan_lines(spark, source_dir), BASE_PERIOD)
    return J.projected_absence_costs(absence, projected, BASE_PERIOD)


def segment_hire_projection(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every scenario projected for each selection from its own 2024 payroll."""
    prepared = lines(spark, source_dir).filter(F.col("period") == BASE_PERIOD)
    return J.segment_projection(prepared, plan_lines(spark, source_dir))


def _projected_premiums(projected: DataFrame) -> DataFrame:
    projected = projected.withColumn("_cost", C.cost_total())
    out = R.premiums_from_sums(projected, ("scenario_id",))
    return out.select(
        "scenario_id", "work_conditions_premium", "overtime_premium", "other_premiums", "total_premiums",
        "overtime_hours", "premium_share_pct", "premium_per_overtime_hour",
    )


# -------------------------------------------------------------- dashboard


def dashboard_reports(
    prepared: DataFrame,
    rates: DataFrame,
    plans: DataFrame,
    fx: DataFrame,
    keep: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> dict[str, DataFrame]:
    """Every payroll report, comparison and projection over prepared lines.

    ``keep`` is applied to the small aggregates that several reports share
    (per-period sums, the baseline, matched plan lines, the projection), so
    a caller writing all reports can persist them once. Reports that only add
    amounts up read them from the sums of the finest segments, so the lines are
    scanned once for all of these.
    """
    cells = keep(R.segment_sums(prepared))
    sums = keep(C.measure_sums(cells))
    base = keep(baseline(cells))
    plan = keep(J.plan_with_rates(plans, rates))
    projected = keep(J.projected_sums(base, plan, BASE_PERIOD))
    monthly = keep(J.monthly_projection(_monthly_actual(prepared), plan, plan))
    totals = keep(R.cost_totals(prepared))
    segments = keep(R.entity_band_costs(cells))
    per_segment = ("period", *P.SEGMENTS)
    return {
        "cost_totals": totals,
        "absence_costs": R.absence_costs(prepared),
        "monthly_costs": R.monthly_costs(prepared),
        "derived_overtime": R.derived_overtime(prepared),
        "efficiency_ratios": R.efficiency_ratios(prepared),
        "dimension_summary": R.dimension_summary(prepared),
        "dimension_benchmark": R.dimension_benchmark(prepared),
        "dimension_benchmark_approx": R.dimension_benchmark_approx(prepared),
        "location_kpis": R.location_kpis(cells),
        "location_staffing": R.location_staffing(cells),
        "location_collar_counts": R.collar_counts(prepared),
        "band_summary": R.band_summary(prepared),
        "entity_band_costs": segments,
        "entity_band_cost_matrix": _cost_matrix(segments),
        "compensation_averages": R.compensation_averages(prepared),
        "segment_cost_cube": R.segment_cost_cube(prepared),
        "segment_cost_totals": R.cost_totals(prepared, per_segment),
        "segment_hours_metrics": R.hours_metrics(cells, per_segment),
        "segment_premium_metrics": R.premium_metrics(cells, per_segment),
        "segment_efficiency": R.segment_efficiency(prepared),
        "segment_year_comparison": C.segment_year_comparison(cells, BASE_PERIOD, COMPARE_PERIOD),
        "overtime_summary": R.overtime_summary(prepared),
        "overtime_by_collar": R.overtime_by_collar(cells),
        "overtime_hotspots": R.overtime_hotspots(prepared),
        "top_overtime_entities": R.top_overtime(cells),
        "hours_metrics": R.hours_metrics(cells),
        "premium_metrics": R.premium_metrics(cells),
        "dimension_values": R.dimension_values(cells),
        "available_bands": R.available_bands(rates),
        "location_union": R.location_union(cells, (COMPARE_PERIOD, BASE_PERIOD)),
        "cost_breakdown": C.cost_breakdown(sums),
        "cost_per_fte_bridge": C.cost_per_fte_bridge(sums),
        "attendance_bridge": C.attendance_bridge(sums),
        "utilization_bridge": C.utilization_bridge(sums),
        "premium_mix": C.premium_mix(sums),
        "absence_mix": C.absence_mix(sums),
        "compensation_mix": C.compensation_mix(R.compensation_averages(prepared)),
        "cost_growth": C.cost_growth(sums),
        "premium_deltas": C.premium_deltas(sums),
        "hours_growth": C.hours_growth(cells, BASE_PERIOD, COMPARE_PERIOD),
        "kpi_variance": C.kpi_variance(cells, BASE_PERIOD, COMPARE_PERIOD),
        "segment_cost_growth": C.segment_cost_growth(cells, BASE_PERIOD, COMPARE_PERIOD),
        "currency_conversion": J.convert_currency(totals.select("period", *MONEY), list(MONEY), fx),
        "hire_projection": J.hire_projection(projected),
        "hire_projection_compat": J.hire_projection_compat(base, plan, BASE_PERIOD),
        "projected_premium_metrics": _projected_premiums(projected),
        "hire_unit_costs": J.hire_unit_costs(plan),
        "projection_growth": J.projection_growth(base, projected, BASE_PERIOD),
        "scenario_sweep": J.scenario_sweep(base, plan, period=BASE_PERIOD),
        "monthly_projection": monthly,
        "projection_series": J.projection_series(monthly, projected),
        "projected_cost_breakdown": C.cost_breakdown(projected, by=("scenario_id",)),
    }


def payroll_dashboard_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recompute every payroll report for all pay years, segments and
    scenarios in one run and store them together as a new dashboard version.

    The prepared lines are stored once, by pay year. Each report is then an
    aggregation that reads only its own columns of that table. Returns one row per stored report with its row count.
    """
    prepared = P.add_row_costs(payroll_load_periods(spark, source_dir))
    shared: list[DataFrame] = []

    def keep(df: DataFrame) -> DataFrame:
        shared.append(df.persist(StorageLevel.MEMORY_AND_DISK))
        return df

    try:
        reports = dashboard_reports(
            prepared,
            scan_table(spark, source_dir, "rate_card"),
            scan_table(spark, source_dir, "hiring_plans"),
            scan_table(spark, source_dir, "fx_rates"),
            keep,
        )
        index = spark.createDataFrame([(name,) for name in reports], "report string")
        version = store.write_version(
            spark, store.table_root(spark, DASHBOARD_STORE), index, sides=reports, parallel=DASHBOARD_WRITERS
        )
    finally:
        for df in shared:
            df.unpersist()
    counts = [
        store.read_version(spark, version, name).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("report"), "rows")
        for name in reports
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
