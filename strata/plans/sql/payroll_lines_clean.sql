-- Payroll lines once per row_id with zero-filled, coerced measures.
SELECT row_id, Corporate_ID, period, pay_date, entity_function, band, location, Blue_White_Collar,
       CAST(fte AS DOUBLE) AS fte,
       coalesce(base_salary, 0)::DOUBLE AS base_salary,
       coalesce(work_conditions_premium, 0)::DOUBLE AS work_conditions_premium,
       coalesce(overtime_premium, 0)::DOUBLE AS overtime_premium,
       CASE WHEN regexp_full_match(trim(other_premiums), '[+-]?[0-9]+(\.[0-9]+)?')
            THEN CAST(trim(other_premiums) AS DOUBLE) ELSE 0 END::DOUBLE AS other_premiums,
       coalesce(annual_bonus, 0)::DOUBLE AS annual_bonus,
       coalesce(profit_sharing, 0)::DOUBLE AS profit_sharing,
       coalesce(social_contribution, 0)::DOUBLE AS social_contribution,
       coalesce(ltips, 0)::DOUBLE AS ltips,
       coalesce(planned_hours, 0)::DOUBLE AS planned_hours,
       coalesce(actual_hours, 0)::DOUBLE AS actual_hours,
       CAST(overtime_hours AS DOUBLE) AS overtime_hours,
       coalesce(sick_hours, 0)::DOUBLE AS sick_hours,
       coalesce(holiday_hours, 0)::DOUBLE AS holiday_hours,
       coalesce(other_absences, 0)::DOUBLE AS other_absences
FROM (SELECT DISTINCT ON (row_id) * FROM payroll_lines)
