"""Reports read from segment sums against the same reports of the lines."""

from __future__ import annotations

import math

import pytest

from strata.operators import compare as C
from strata.operators import reports as R
from strata.plans import payroll

PER_SEGMENT = ("period", *payroll.P.SEGMENTS)
REPORTS = {
    "measure_sums": lambda df: C.measure_sums(df).drop("lines"),
    "baseline": lambda df: payroll.baseline(df).drop("lines"),
    "location_kpis": R.location_kpis,
    "location_staffing": R.location_staffing,
    "entity_band_costs": R.entity_band_costs,
    "overtime_by_collar": R.overtime_by_collar,
    "top_overtime": R.top_overtime,
    "hours_metrics": R.hours_metrics,
    "segment_hours": lambda df: R.hours_metrics(df, PER_SEGMENT),
    "premium_metrics": R.premium_metrics,
    "segment_premiums": lambda df: R.premium_metrics(df, PER_SEGMENT),
    "dimension_values": R.dimension_values,
    "location_union": lambda df: R.location_union(df, (2023, 2024)),
    "segment_year_comparison": lambda df: C.segment_year_comparison(df, 2024, 2023),
    "hours_growth": lambda df: C.hours_growth(df, 2024, 2023),
    "kpi_variance": lambda df: C.kpi_variance(df, 2024, 2023),
    "segment_cost_growth": lambda df: C.segment_cost_growth(df, 2024, 2023),
}


@pytest.fixture(scope="module")
def frames(spark, sf_mid):
    prepared = payroll.lines(spark, sf_mid).cache()
    return prepared, R.segment_sums(prepared).cache()


def _rows(df):
    rows = [tuple(r) for r in df.collect()]
    return sorted(rows, key=lambda r: [(v is None, str(v)) for v in r if not isinstance(v, float)])


@pytest.mark.parametrize("name", REPORTS)
def test_segment_sums_give_the_same_report(frames, name):
    lines, cells = (_rows(REPORTS[name](df)) for df in frames)
    assert len(lines) == len(cells) > 0
    for a, b in zip(lines, cells, strict=True):
        for x, y in zip(a, b, strict=True):
            same = math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6) if isinstance(x, float) and isinstance(y, float) else x == y
            assert same, (a, b)
