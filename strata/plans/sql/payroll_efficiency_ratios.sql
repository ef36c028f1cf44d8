-- Cost per hour, overtime shares and absence cost share per pay year.
WITH s AS (
    SELECT period, sum(row_cost) c, sum(planned_hours) p, sum(actual_hours) a, sum(overtime_hours) o,
           sum(greatest(0, actual_hours - planned_hours)) d, sum(absence_cost) ac, sum(base_salary) b
    FROM ({payroll_costed_lines}) GROUP BY period)
SELECT period,
       CASE WHEN p > 0 THEN c / p ELSE 0 END AS cost_per_planned_hour,
       CASE WHEN a > 0 THEN c / a ELSE 0 END AS cost_per_actual_hour,
       CASE WHEN a > 0 THEN o / a ELSE 0 END * 100 AS overtime_pct_of_actual,
       CASE WHEN a > 0 THEN d / a ELSE 0 END * 100 AS derived_overtime_pct_of_actual,
       CASE WHEN b > 0 THEN ac / b ELSE 0 END * 100 AS absence_cost_pct_of_base
FROM s
