-- Clean payroll lines with their line cost and five cost groups.
SELECT *,
       base_salary + work_conditions_premium + overtime_premium + other_premiums + annual_bonus
         + profit_sharing + social_contribution + ltips AS row_cost,
       base_salary AS base,
       work_conditions_premium + overtime_premium + other_premiums AS premiums,
       annual_bonus + profit_sharing AS bonuses,
       social_contribution AS social,
       ltips AS ltips_group,
       sick_hours + holiday_hours + other_absences AS absence_hours,
       base_salary / 260 * (sick_hours + holiday_hours + other_absences) / 8 AS absence_cost,
       overtime_hours * 1.5 * CASE WHEN planned_hours <> 0 THEN base_salary / planned_hours ELSE 0 END AS est_overtime
FROM ({payroll_lines_clean})
