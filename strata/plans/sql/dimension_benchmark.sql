-- Benchmark of each dimension value against its pay year.
WITH g AS (
    SELECT period, dimension, value, sum(fte) AS fte, sum(row_cost) AS total_cost, median(row_cost) AS median_row_cost
    FROM ({payroll_dimension_pairs}) GROUP BY ALL),
o AS (SELECT period, CASE WHEN sum(fte) > 0 THEN sum(row_cost) / sum(fte) ELSE 0 END AS overall_cost_per_fte
      FROM ({payroll_costed_lines}) GROUP BY period)
SELECT period, dimension, value, fte, total_cost, median_row_cost,
       CASE WHEN fte > 0 THEN total_cost / fte ELSE 0 END AS cost_per_fte, overall_cost_per_fte
FROM g JOIN o USING (period)
