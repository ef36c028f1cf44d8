-- Each scenario's projected measures: 2024 baseline plus matched hires x rates.
WITH a AS (
    SELECT scenario_id,
           coalesce(sum(CASE WHEN matched THEN hires * avg_base_salary END), 0) a1,
           coalesce(sum(CASE WHEN matched THEN hires * avg_work_conditions END), 0) a2,
           coalesce(sum(CASE WHEN matched THEN hires * avg_overtime END), 0) a3,
           coalesce(sum(CASE WHEN matched THEN hires * avg_other_premiums END), 0) a4,
           coalesce(sum(CASE WHEN matched THEN hires * avg_annual_bonus END), 0) a5,
           coalesce(sum(CASE WHEN matched THEN hires * avg_profit_sharing END), 0) a6,
           coalesce(sum(CASE WHEN matched THEN hires * avg_social_contribution END), 0) a7,
           coalesce(sum(CASE WHEN matched THEN hires * avg_ltips END), 0) a8,
           coalesce(sum(CASE WHEN matched THEN hires * avg_planned_hours END), 0) ap,
           coalesce(sum(CASE WHEN matched THEN hires * avg_hiring_cost END), 0) AS hiring_costs,
           coalesce(sum(CASE WHEN matched THEN hires END), 0)::BIGINT AS matched_hires,
           coalesce(sum(CASE WHEN NOT matched THEN hires END), 0)::BIGINT AS unmatched_hires
    FROM ({payroll_plan_rates}) GROUP BY scenario_id)
SELECT scenario_id, b.base_salary + a1 AS base_salary, b.work_conditions_premium + a2 AS work_conditions_premium,
       b.overtime_premium + a3 AS overtime_premium, b.other_premiums + a4 AS other_premiums,
       b.annual_bonus + a5 AS annual_bonus, b.profit_sharing + a6 AS profit_sharing,
       b.social_contribution + a7 AS social_contribution, b.ltips + a8 AS ltips,
       b.fte + matched_hires AS fte, b.planned + ap AS planned_hours, b.overtime AS overtime_hours,
       hiring_costs, matched_hires, unmatched_hires, a1, a2, a3, a4, a5, a6, a7, a8
FROM a, ({payroll_baseline}) b
