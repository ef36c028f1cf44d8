-- Overtime hours, estimated cost and cost per hour per pay year.
SELECT period, sum(overtime_hours) AS overtime_hours, sum(est_overtime) AS estimated_overtime_cost,
       CASE WHEN sum(overtime_hours) > 0 THEN sum(est_overtime) / sum(overtime_hours) ELSE 0 END AS cost_per_overtime_hour
FROM ({payroll_costed_lines}) GROUP BY period
