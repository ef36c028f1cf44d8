-- FTE, cost, mean base and cost per FTE per dimension value and pay year.
SELECT period, dimension, value, sum(fte) AS fte, sum(row_cost) AS total_cost, avg(base_salary) AS mean_base_salary,
       CASE WHEN sum(fte) > 0 THEN sum(row_cost) / sum(fte) ELSE 0 END AS cost_per_fte
FROM ({payroll_dimension_pairs}) GROUP BY ALL
