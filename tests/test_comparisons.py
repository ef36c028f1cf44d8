"""Period comparisons and plan costs with hand-worked values. The payroll
sums and rates are made up for the test."""

from __future__ import annotations

from strata.operators import compare as C


def test_a_segment_absent_in_one_year_counts_as_zero(spark):
    amounts = [c for c in C.SUMMED if c != "base_salary"]
    rows = spark.createDataFrame([(2023, "closed", 100.0), (2024, "opened", 50.0)], "period int, unit string, base_salary double")
    sums = rows.selectExpr("*", *[f"0D AS {c}" for c in amounts])
    growth = C.cost_growth(sums, by=("period", "unit")).filter("category = 'total_cost'")
    got = {(r.period, r.unit, r.old, r.new, r.trend) for r in growth.collect()}
    assert got == {(2024, "closed", 100.0, 0.0, "down"), (2024, "opened", 0.0, 50.0, "from_zero")}
    assert C.premium_deltas(sums, by=("period", "unit")).count() == 2
