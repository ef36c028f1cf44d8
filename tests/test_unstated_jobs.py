"""Jobs without reference SQL, checked against brute-force versions built
from jobs that have it."""

from __future__ import annotations

import math

import pytest

from strata.operators import payroll as P
from strata.plans import payroll


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    path = data_root / request.param
    if not path.exists():
        pytest.skip(f"no {request.param} tables")
    return str(path)


def test_approx_benchmark_is_within_two_percent_of_the_exact_median(spark, folder):
    approx = payroll.dimension_benchmark_approx(spark, folder)
    exact = payroll.dimension_benchmark(spark, folder)
    keys = ["period", "dimension", "value"]
    a = {tuple(r[k] for k in keys): r for r in approx.collect()}
    e = {tuple(r[k] for k in keys): r for r in exact.collect()}
    assert set(a) == set(e) and a
    for key, row in e.items():
        got = a[key]
        assert math.isclose(got.fte, row.fte, rel_tol=1e-9, abs_tol=1e-6)
        assert math.isclose(got.total_cost, row.total_cost, rel_tol=1e-9, abs_tol=1e-6)
        assert abs(got.approx_median_row_cost - row.median_row_cost) <= 0.02 * abs(row.median_row_cost) + 1e-9, key


def test_cost_matrix_cells_equal_the_pair_costs(spark, folder):
    matrix = payroll.entity_band_cost_matrix(spark, folder)
    pairs = payroll.entity_band_costs(spark, folder).collect()
    entities = sorted({r[P.ENTITY] for r in pairs})
    assert matrix.columns == ["period", P.BAND, *entities]
    cells = {}
    for row in matrix.collect():
        for entity in entities:
            if row[entity] is not None:
                cells[(row.period, row[P.BAND], entity)] = row[entity]
    expected = {(r.period, r[P.BAND], r[P.ENTITY]): r.cost_per_fte for r in pairs}
    assert cells.keys() == {k for k, v in expected.items() if v is not None}
    for key, value in cells.items():
        assert math.isclose(value, expected[key], rel_tol=1e-12), key
    # one row per (period, band) seen in the pairs
    assert matrix.count() == len({(r.period, r[P.BAND]) for r in pairs})


def test_null_segment_values_kept_as_a_group_when_asked(spark, data_root):
    from strata.operators import reports as R

    folder = data_root / "odd"
    if not folder.exists():
        pytest.skip("no odd tables")
    lines = payroll.lines(spark, str(folder))
    kept = R.dimension_benchmark(lines, keep_null_keys=True)
    default = R.dimension_benchmark(lines)
    nulls = kept.filter("value IS NULL").collect()
    rows = lines.select("period", P.ENTITY, P.COLLAR, P.LOCATION, "fte", "row_cost").collect()
    cols = {"entity": P.ENTITY, "collar": P.COLLAR, "location": P.LOCATION}
    expected = {}
    for r in rows:
        for dim, col in cols.items():
            if r[col] is None:
                expected.setdefault((r.period, dim), []).append(r)
    assert {(n.period, n.dimension) for n in nulls} == set(expected)
    for n in nulls:
        group = expected[(n.period, n.dimension)]
        costs = sorted(g.row_cost for g in group)
        mid = len(costs) // 2
        median = costs[mid] if len(costs) % 2 else (costs[mid - 1] + costs[mid]) / 2
        assert math.isclose(n.median_row_cost, median, rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(n.fte, sum(g.fte for g in group), rel_tol=1e-9, abs_tol=1e-9)
    # the default leaves NULL values out and is otherwise the same
    assert default.count() == kept.count() - len(nulls)
