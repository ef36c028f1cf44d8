-- Entities with positive estimated overtime cost.
WITH e AS (SELECT period, entity_function, sum(overtime_hours) AS overtime_hours, sum(est_overtime) AS estimated_overtime_cost
           FROM ({payroll_costed_lines}) WHERE entity_function IS NOT NULL GROUP BY ALL HAVING sum(est_overtime) > 0)
SELECT *, CASE WHEN overtime_hours > 0 THEN estimated_overtime_cost / overtime_hours ELSE 0 END AS cost_per_overtime_hour,
       estimated_overtime_cost = max(estimated_overtime_cost) OVER (PARTITION BY period) AS is_costliest
FROM e
