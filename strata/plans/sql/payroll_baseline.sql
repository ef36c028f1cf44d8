-- Summed measures of the 2024 lines (zeros when none).
SELECT coalesce(sum(fte), 0) fte, coalesce(sum(planned_hours), 0) planned, coalesce(sum(overtime_hours), 0) overtime,
       coalesce(sum(base_salary), 0) base_salary, coalesce(sum(work_conditions_premium), 0) work_conditions_premium,
       coalesce(sum(overtime_premium), 0) overtime_premium, coalesce(sum(other_premiums), 0) other_premiums,
       coalesce(sum(annual_bonus), 0) annual_bonus, coalesce(sum(profit_sharing), 0) profit_sharing,
       coalesce(sum(social_contribution), 0) social_contribution, coalesce(sum(ltips), 0) ltips
FROM ({payroll_costed_lines}) WHERE period = 2024
