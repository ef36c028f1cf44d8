-- Derived and recorded overtime hours per pay year.
SELECT period, sum(greatest(0, actual_hours - planned_hours)) AS derived_overtime_hours,
       sum(overtime_hours) AS recorded_overtime_hours
FROM ({payroll_costed_lines}) GROUP BY period
