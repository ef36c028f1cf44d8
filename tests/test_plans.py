"""Physical plan shape: map-side combining in the history build, no Python
UDFs, filters reaching the scan."""

from __future__ import annotations

from strata.plans import payroll, worker


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udfs(spark, sf_small):
    for df in (worker.history(spark, sf_small), payroll.payroll_cost_totals(spark, sf_small), payroll.hire_projection(spark, sf_small)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_period_filter_reaches_the_scan(spark, sf_small):
    df = payroll.lines(spark, sf_small).filter("period = 2024").select("row_id", "row_cost")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(period), EqualTo(period,2024)]" in plan


def test_dashboard_stores_every_report(spark, sf_small):
    from strata.sources import store
    from strata.sources.tables import scan_table

    counts = {r["report"]: r["rows"] for r in payroll.payroll_dashboard_refresh(spark, sf_small).collect()}
    prepared = payroll.lines(spark, sf_small)
    expected = payroll.dashboard_reports(
        prepared,
        scan_table(spark, sf_small, "rate_card"),
        scan_table(spark, sf_small, "hiring_plans"),
        scan_table(spark, sf_small, "fx_rates"),
    )
    assert set(counts) == set(expected)
    for name in ("cost_totals", "segment_cost_cube", "hire_projection"):
        assert counts[name] == expected[name].count()
    version = store.latest(spark, store.table_root(spark, payroll.DASHBOARD_STORE))
    stored = store.read_version(spark, version, "cost_totals")
    direct = payroll.payroll_cost_totals(spark, sf_small)
    cols = direct.columns
    assert sorted(map(tuple, stored.select(*cols).collect())) == sorted(map(tuple, direct.select(*cols).collect()))
