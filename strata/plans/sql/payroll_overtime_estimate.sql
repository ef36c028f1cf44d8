-- Hourly base rate and estimated overtime cost per line.
SELECT row_id, CASE WHEN planned_hours <> 0 THEN base_salary / planned_hours ELSE 0 END AS hourly_rate,
       overtime_hours * (CASE WHEN planned_hours <> 0 THEN base_salary / planned_hours ELSE 0 END) * 1.5 AS estimated_overtime_cost
FROM ({payroll_costed_lines})
