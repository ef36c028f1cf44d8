-- 2024 absence beside each scenario's projected base salary.
WITH a AS (SELECT coalesce(sum(absence_hours), 0) AS hours, coalesce(sum(absence_cost), 0) AS cost, coalesce(sum(base_salary), 0) AS base
           FROM ({payroll_costed_lines}) WHERE period = 2024),
h AS (SELECT scenario_id, coalesce(sum(hires * avg_base_salary) FILTER (matched), 0) AS added FROM ({payroll_plan_rates}) GROUP BY ALL)
SELECT scenario_id, hours AS absence_hours, cost AS absence_cost, base + added AS total_base_salary,
       CASE WHEN base + added > 0 THEN cost / (base + added) * 100 ELSE 0 END AS absence_cost_pct_of_base
FROM h, a
