"""Month-end retention and snapshot stacking."""

from __future__ import annotations

import datetime as dt

from strata.operators import retention as R

SCHEMA = "Effective_Date string, v string"


def test_month_ends_and_latest(spark):
    rows = [
        ("2024-01-30", "a"),
        ("2024-01-31", "a"),
        ("2024-01-31", "a"),  # the same row twice
        ("2024-02-28", "a"),
        ("2024-02-29 00:00:00", "a"),
        ("2024-03-29", "a"),
        (None, "a"),
        ("31/12/2024", "a"),
        ("2024-13-01", "a"),
        ("n/a", "a"),
        (" 2024-04-10", "a"),
    ]
    kept = R.retain_month_ends(spark.createDataFrame(rows, SCHEMA))
    dates = sorted(r.Effective_Date for r in kept.collect())
    assert dates == [dt.date(2024, 1, 31), dt.date(2024, 2, 29), dt.date(2024, 4, 10)]
    again = R.retain_month_ends(kept)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, kept.collect()))


def test_stack_keeps_current_repeats(spark):
    schema = "snapshot_date date, v string"
    rows = [(dt.date(2024, 1, 1), "x"), (dt.date(2024, 1, 1), "x"), (dt.date(2024, 2, 1), "y"), (dt.date(2024, 2, 1), "y"), (None, "z")]
    current, historic = R.split_latest(spark.createDataFrame(rows, schema))
    stacked = R.stack_snapshots(current, historic)
    got = sorted((str(r.snapshot_date), r.v) for r in stacked.collect())
    assert got == [("2024-01-01", "x"), ("2024-02-01", "y"), ("2024-02-01", "y"), ("None", "z")]
