-- Verdict on each hour KPI between 2023 and 2024.
SELECT per_fte, metric, main_value, compare_value, main_value - compare_value AS change,
       CASE WHEN compare_value <> 0 THEN (main_value - compare_value) / compare_value * 100
            WHEN main_value = 0 THEN 0 ELSE 'inf'::DOUBLE END AS change_pct,
       CASE WHEN main_value - compare_value = 0 THEN 'unchanged'
            WHEN metric = 'fte' THEN 'neutral'
            WHEN metric IN ('planned_hours', 'attendance_hours', 'productivity_pct') AND main_value > compare_value THEN 'good'
            WHEN metric IN ('overtime_hours', 'absence_hours', 'absence_rate_pct') AND main_value < compare_value THEN 'good'
            ELSE 'bad' END AS verdict
FROM ({payroll_hour_kpis})
WHERE metric IN ('fte', 'planned_hours', 'attendance_hours', 'productivity_pct', 'overtime_hours', 'absence_hours', 'absence_rate_pct')
