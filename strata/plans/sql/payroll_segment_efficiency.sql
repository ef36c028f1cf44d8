-- Efficiency ratios for every entity x band x collar selection, NULL meaning all lines.
WITH x AS (
    SELECT l.*, e.v AS e, b.v AS b, c.v AS c FROM ({payroll_costed_lines}) l,
         LATERAL (SELECT entity_function AS v WHERE entity_function IS NOT NULL UNION ALL SELECT NULL) e,
         LATERAL (SELECT band AS v WHERE band IS NOT NULL UNION ALL SELECT NULL) b,
         LATERAL (SELECT Blue_White_Collar AS v WHERE Blue_White_Collar IS NOT NULL UNION ALL SELECT NULL) c),
s AS (SELECT period, e, b, c, sum(row_cost) AS cost, sum(planned_hours) AS p, sum(actual_hours) AS a, sum(overtime_hours) AS o,
             sum(greatest(0, actual_hours - planned_hours)) AS d, sum(absence_cost) AS ab,
             CASE WHEN abs(sum(base_salary)) > 1e-6 THEN sum(base_salary) ELSE 0 END AS bs FROM x GROUP BY ALL)
SELECT period, e AS entity_function, b AS band, c AS Blue_White_Collar,
       CASE WHEN p > 0 THEN cost / p ELSE 0 END AS cost_per_planned_hour, CASE WHEN a > 0 THEN cost / a ELSE 0 END AS cost_per_actual_hour,
       CASE WHEN a > 0 THEN o / a * 100 ELSE 0 END AS overtime_pct_of_actual,
       CASE WHEN a > 0 THEN d / a * 100 ELSE 0 END AS derived_overtime_pct_of_actual,
       CASE WHEN bs > 0 THEN ab / bs * 100 ELSE 0 END AS absence_cost_pct_of_base
FROM s
