-- FTE, cost and cost per FTE per entity and band.
SELECT period, entity_function, band, sum(fte) AS fte, sum(row_cost) AS total_cost,
       CASE WHEN sum(fte) > 0 THEN sum(row_cost) / sum(fte) ELSE 0 END AS cost_per_fte
FROM ({payroll_costed_lines}) WHERE entity_function IS NOT NULL AND band IS NOT NULL GROUP BY ALL
