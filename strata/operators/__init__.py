"""DataFrame operators: history, retention, payroll, reports, comparisons,
plan costing and exact quantiles."""
