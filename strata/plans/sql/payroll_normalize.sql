-- Row id and the fourteen normalised measures.
SELECT row_id, base_salary, work_conditions_premium, overtime_premium, other_premiums, annual_bonus, profit_sharing,
       social_contribution, ltips, planned_hours, actual_hours, overtime_hours, sick_hours, holiday_hours, other_absences
FROM ({payroll_lines_clean})
