-- Ten hour metrics of 2024 against 2023 with growth.
SELECT *, CASE WHEN compare_value <> 0 THEN (main_value - compare_value) / compare_value * 100
               WHEN main_value = 0 THEN 0 ELSE 'inf'::DOUBLE END AS growth_pct
FROM ({payroll_hour_kpis})
