-- FTE per entity within location and pay year.
SELECT period, location, entity_function, sum(fte) AS fte
FROM ({payroll_costed_lines}) WHERE location IS NOT NULL AND entity_function IS NOT NULL GROUP BY ALL
