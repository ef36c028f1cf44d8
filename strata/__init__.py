"""strata: table history and workforce cost analytics on Spark.

The package turns repeated full snapshots into type 2 slowly changing
dimension histories (in batch or as snapshot rows stream in), thins dated
snapshots to month-ends, and computes payroll totals, breakdowns, period
comparisons, hours and overtime metrics and hiring-plan projections.

Every operator takes and returns DataFrames and is written with Spark's own
functions, so Catalyst plans it and Tungsten runs it; only reading and
writing tables triggers actions.

Layout:

* ``functions`` - small column expressions shared by the operators.
* ``sources``   - table readers and the versioned table store.
* ``operators`` - history, retention, payroll, report, comparison and
  plan-costing operators.
* ``streaming`` - incremental history maintenance with Structured Streaming.
* ``plans``     - the named jobs over the worker, stock and payroll tables.
"""

__all__ = ["functions", "sources", "operators", "streaming", "plans"]
