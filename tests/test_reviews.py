"""Payroll reviews on small rows worked out by hand."""

from __future__ import annotations

import datetime as dt

from strata.operators.compare import cost_drivers
from strata.operators.reviews import match_corrections


def test_corrections_take_the_latest_line_paid_before_them(spark):
    def day(n):
        return dt.date(2024, 1, n)

    rows = [
        (1, "a", 2024, day(5), 100.0),
        (2, "a", 2024, day(9), 100.0),
        (3, "a", 2024, day(9), 100.0),
        (4, "a", 2024, day(9), -100.0),  # same day: the greatest row id
        (5, "a", 2024, day(12), -100.0),  # the same line once more
        (6, "a", 2024, day(20), 100.0),  # paid after both
        (7, "a", 2024, day(7), -100.0),  # only line 1 was paid by then
        (8, "a", 2024, day(4), -100.0),  # nothing was paid yet
        (9, "a", 2024, None, -100.0),
        (10, "b", 2024, day(30), -100.0),  # another worker's amount
        (11, "b", 2024, day(1), None),
    ]
    lines = spark.createDataFrame(rows, "row_id long, Corporate_ID string, period int, pay_date date, base_salary double")
    got = {r.row_id: (r.reversed_row_id, r.times_reversed) for r in match_corrections(lines).collect()}
    assert got == {4: (3, 2), 5: (3, 2), 7: (1, 1), 8: (None, 0), 9: (None, 0), 10: (None, 0)}
    assert match_corrections(lines.limit(0)).count() == 0


def test_cost_drivers_add_up_to_the_change(spark):
    rows = [("grown", 2023, 1.0, 100.0), ("grown", 2024, 2.0, 260.0), ("new", 2024, 1.0, 50.0), ("gone", 2023, 2.0, 80.0)]
    lines = spark.createDataFrame(rows, "segment string, period int, fte double, row_cost double")
    got = {r.segment: (r.size_effect, r.mix_effect, r.rate_effect) for r in cost_drivers(lines, 2024, 2023, by=["segment"]).collect()}
    # The workforce keeps its size of 3.
    assert got == {"grown": (0.0, 100.0, 60.0), "new": (0.0, 50.0, 0.0), "gone": (0.0, -80.0, 0.0)}
