-- FTE, cost, mean line cost and rank per band and pay year.
WITH b AS (SELECT period, band, sum(fte) AS fte, sum(row_cost) AS total_cost, avg(row_cost) AS mean_row_cost
           FROM ({payroll_costed_lines}) WHERE band IS NOT NULL GROUP BY ALL)
SELECT *, CAST(rank() OVER (PARTITION BY period ORDER BY mean_row_cost DESC) AS INTEGER) AS rank FROM b
