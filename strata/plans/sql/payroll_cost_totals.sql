-- Twenty headline totals per pay year.
SELECT period,
       sum(base_salary) AS total_base_salary, sum(overtime_premium) AS total_overtime_premium_cost,
       sum(work_conditions_premium) AS total_work_conditions_premium_cost,
       sum(other_premiums) AS total_other_specific_premiums_cost, sum(annual_bonus) AS total_bonuses,
       sum(profit_sharing) AS total_profit_sharing, sum(social_contribution) AS total_social_contributions,
       sum(ltips) AS total_ltips, sum(fte) AS total_fte, sum(planned_hours) AS total_planned_hours,
       sum(actual_hours) AS total_actual_hours, sum(sick_hours) AS total_sick_hours,
       sum(holiday_hours) AS total_holiday_hours, sum(other_absences) AS total_other_absences_hours,
       sum(absence_cost) AS total_absence_costs, sum(overtime_hours) AS total_overtime_hours,
       sum(premiums) AS total_premiums, sum(absence_hours) AS total_all_absence_hours,
       sum(row_cost) AS total_cost,
       CASE WHEN sum(fte) > 0 THEN sum(row_cost) / sum(fte) ELSE 0 END AS fte_costs
FROM ({payroll_costed_lines})
GROUP BY period
