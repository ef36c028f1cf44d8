-- Absence cost, hours and share of base per pay year.
SELECT period, sum(absence_cost) AS absence_cost, sum(absence_hours) AS absence_hours,
       CASE WHEN sum(base_salary) > 0 THEN sum(absence_cost) / sum(base_salary) * 100 ELSE 0 END AS absence_cost_pct_of_base
FROM ({payroll_costed_lines})
GROUP BY period
