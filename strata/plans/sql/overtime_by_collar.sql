-- Overtime hours and share per collar and pay year.
WITH c AS (SELECT period, Blue_White_Collar, sum(overtime_hours) AS overtime_hours
           FROM ({payroll_costed_lines}) WHERE Blue_White_Collar IS NOT NULL GROUP BY ALL)
SELECT *, CASE WHEN sum(overtime_hours) OVER (PARTITION BY period) > 0
               THEN overtime_hours / sum(overtime_hours) OVER (PARTITION BY period) ELSE 0 END AS share
FROM c
