-- Cost, FTE and cost per FTE per location and pay year.
SELECT period, location, sum(row_cost) AS total_cost, sum(fte) AS fte,
       CASE WHEN sum(fte) > 0 THEN sum(row_cost) / sum(fte) ELSE 0 END AS cost_per_fte
FROM ({payroll_costed_lines}) WHERE location IS NOT NULL GROUP BY ALL
