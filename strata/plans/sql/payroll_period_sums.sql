-- Summed measures per pay year.
SELECT period, sum(fte) fte, sum(planned_hours) planned, sum(actual_hours) actual, sum(overtime_hours) overtime,
       sum(sick_hours) sick, sum(holiday_hours) holiday, sum(other_absences) other,
       sum(base_salary) base_salary, sum(work_conditions_premium) work_conditions_premium,
       sum(overtime_premium) overtime_premium, sum(other_premiums) other_premiums, sum(annual_bonus) annual_bonus,
       sum(profit_sharing) profit_sharing, sum(social_contribution) social_contribution, sum(ltips) ltips,
       sum(row_cost) cost
FROM ({payroll_costed_lines}) GROUP BY period
