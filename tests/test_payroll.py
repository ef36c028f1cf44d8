"""Payroll goldens on four invented lines (amounts made up for the test)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.operators import compare as C
from strata.operators import payroll as P
from strata.operators import reports as R

SCHEMA = (
    "row_id bigint, period int, pay_date date, entity_function string, band string, location string, "
    "Blue_White_Collar string, fte double, base_salary double, work_conditions_premium double, "
    "overtime_premium double, other_premiums string, annual_bonus double, profit_sharing double, "
    "social_contribution double, ltips double, planned_hours double, actual_hours double, overtime_hours double, "
    "sick_hours double, holiday_hours double, other_absences double"
)
ROWS = [
    (1, 2024, dt.date(2024, 1, 31), "Ops", "BV", "North", "BC", 1.0, 52000.0, 1000.0, 3000.0, "0", 2000.0, 1000.0, 10000.0, 0.0, 2080.0, 2100.0, 100.0, 16.0, 64.0, 0.0),
    (2, 2024, dt.date(2024, 3, 31), "Ops", "BV", "North", "WC", 0.5, 26000.0, None, 0.0, " 500 ", 1000.0, 500.0, 5000.0, 0.0, 1040.0, 1000.0, 0.0, 8.0, 32.0, 0.0),
    (3, 2024, dt.date(2024, 3, 31), "Finance", "BIII", "South", "WC", 1.0, 104000.0, 0.0, 0.0, "n/a", 10000.0, 2000.0, 20000.0, 8000.0, 2080.0, 1990.0, 0.0, 0.0, 80.0, 8.0),
    (4, 2023, dt.date(2023, 12, 31), "Ops", "BV", "North", "BC", 1.0, 50000.0, 1000.0, 2000.0, "", 2000.0, 1000.0, 4000.0, 0.0, 2080.0, 2080.0, 80.0, 0.0, 80.0, 0.0),
    (4, 2023, dt.date(2023, 12, 31), "Ops", "BV", "North", "BC", 1.0, 50000.0, 1000.0, 2000.0, "", 2000.0, 1000.0, 4000.0, 0.0, 2080.0, 2080.0, 80.0, 0.0, 80.0, 0.0),
]
RATE_SCHEMA = (
    "entity_function string, band string, location string, avg_base_salary double, avg_work_conditions double, "
    "avg_overtime double, avg_other_premiums double, avg_annual_bonus double, avg_profit_sharing double, "
    "avg_social_contribution double, avg_ltips double, avg_planned_hours double, avg_hiring_cost double"
)
RATE = ("Ops", "BV", "North", 48000.0, 1000.0, 1000.0, 0.0, 1000.0, 1000.0, 8000.0, 0.0, 2080.0, 5000.0)
PLAN_SCHEMA = "plan_line_id bigint, scenario_id bigint, entity_function string, band string, location string, hires int, start_month int"


@pytest.fixture(scope="module")
def lines(spark):
    return P.add_row_costs(P.prepare_lines(spark.createDataFrame(ROWS, SCHEMA))).cache()


def one(df, **where):
    for k, v in where.items():
        df = df.filter(F.col(k) == v)
    rows = df.collect()
    assert len(rows) == 1, rows
    return rows[0]


def test_totals(lines):
    t = one(R.cost_totals(lines), period=2024)
    assert t.total_cost == 246000 and t.total_fte == 2.5 and t.fte_costs == 98400 and t.total_premiums == 4500
    assert t.total_other_specific_premiums_cost == 500  # ' 500 ' reads as 500, 'n/a' as 0
    assert one(R.cost_totals(lines), period=2023).total_cost == 60000  # the repeated export counts once


def test_absence_monthly_and_overtime(lines):
    a = one(R.absence_costs(lines), period=2024)
    assert a.absence_hours == 208 and a.absence_cost == pytest.approx(6900)
    months = {r.month: r.monthly_cost for r in R.monthly_costs(lines).filter("year = 2024").collect()}
    assert months[1] == 69000 and months[3] == 177000 and sum(months.values()) == 246000 and len(months) == 12
    o = one(R.overtime_summary(lines), period=2024)
    assert o.estimated_overtime_cost == pytest.approx(3750)
    assert one(R.premium_metrics(lines), period=2024).premium_per_overtime_hour == 30
    assert one(R.derived_overtime(lines), period=2024).derived_overtime_hours == 20


def test_hours_and_bridges(lines):
    h = one(R.hours_metrics(lines), period=2024, per_fte=False)
    assert h.attendance_hours == 5092 and h.productivity_pct == pytest.approx(96.0755, abs=1e-4) and h.absence_rate_pct == 4
    sums = C.measure_sums(lines)
    bridge = {r.step: r for r in C.utilization_bridge(sums).filter("period = 2024").collect()}
    assert [bridge[i].amount for i in (1, 2, 3, 4)] == [5200, -210, 100, 5090]
    assert bridge[3].running_total == bridge[4].amount
    per_fte = C.cost_per_fte_bridge(sums).filter("period = 2024").collect()
    total = [r for r in per_fte if r.kind == "total"][0]
    assert max(r.running_total for r in per_fte if r.kind == "add") == pytest.approx(total.amount)


def test_segments_and_mix(lines):
    assert one(R.band_summary(lines), period=2024, band="BV").mean_row_cost == 51000
    assert one(R.entity_band_costs(lines), period=2024, entity_function="Ops", band="BV").cost_per_fte == 68000
    mix = C.compensation_mix(R.compensation_averages(lines))
    fin = mix.filter("period = 2024 AND dimension = 'entity' AND value = 'Finance'").collect()
    assert {r.component: round(r.share, 4) for r in fin}["base"] == 0.7222
    assert sum(r.share for r in fin) == pytest.approx(1.0)
    halved = C.compensation_mix(R.compensation_averages(lines), compat=True)
    fin6 = {r.component: r.share for r in halved.filter("period = 2024 AND dimension = 'entity' AND value = 'Finance'").collect()}
    assert set(fin6) == set(P.GROUPS) | {"total"}
    assert fin6["total"] == pytest.approx(0.5) and fin6["base"] == pytest.approx(0.7222 / 2, abs=1e-4)
    growth = one(C.cost_growth(C.measure_sums(lines)), period=2024, category="total_cost")
    assert round(growth.growth_pct, 1) == 310.0
    assert one(C.cost_growth(C.measure_sums(lines)), period=2024, category="ltips").growth_pct == float("inf")


def test_segment_filter_is_exact(spark):
    rows = [(1, "Ops", "BV", "BC"), (2, "Ops", "bv", "BC"), (3, None, "BV", "BC"), (4, "Ops", "BV ", "BC"), (5, "Ops", "BIV", "WC")]
    df = spark.createDataFrame(rows, "row_id bigint, entity_function string, band string, Blue_White_Collar string")
    kept = P.filter_segments(df, entities=("Ops",), band_group="below_biii", collar="BC")
    assert [r.row_id for r in kept.collect()] == [1]


def test_required_measures_are_checked(spark):
    df = spark.createDataFrame([(1, "x")], "row_id bigint, fte string")
    with pytest.raises(ValueError):
        P.validate_measures(df)


def test_nan_amounts_count_as_zero(spark):
    from strata.operators.payroll import normalize_measures

    lines = spark.createDataFrame([(float("nan"), 1.0, 0.0)], "base_salary double, fte double, overtime_hours double")
    assert normalize_measures(lines).first()["base_salary"] == 0.0


def test_locations_of_two_years_are_sorted(spark):
    from strata.operators.reports import location_union

    lines = spark.createDataFrame([("C", 2023), ("A", 2024), ("B", 2023), ("A", 2023), (None, 2024)], "location string, period int")
    assert [tuple(r) for r in location_union(lines, (2023, 2024)).collect()] == [("A", True, True), ("B", True, False), ("C", True, False)]


def test_monthly_costs_per_segment(lines):
    months = R.monthly_costs(lines, by=(P.ENTITY, P.COLLAR)).filter("year = 2024 AND monthly_cost <> 0")
    found = {(r[P.ENTITY], r[P.COLLAR], r.month): r.monthly_cost for r in months.collect()}
    assert found == {("Ops", "BC", 1): 69000, ("Ops", "WC", 3): 33000, ("Finance", "WC", 3): 144000}
