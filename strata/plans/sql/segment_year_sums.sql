-- Sums of one year's amounts, rounded so that amounts that cancel give 0.
round(coalesce(sum(base_salary) FILTER (period = y), 0), 6) AS base_salary,
round(coalesce(sum(work_conditions_premium) FILTER (period = y), 0), 6) AS work_conditions_premium,
round(coalesce(sum(overtime_premium) FILTER (period = y), 0), 6) AS overtime_premium,
round(coalesce(sum(other_premiums) FILTER (period = y), 0), 6) AS other_premiums,
round(coalesce(sum(annual_bonus) FILTER (period = y), 0), 6) AS annual_bonus,
round(coalesce(sum(profit_sharing) FILTER (period = y), 0), 6) AS profit_sharing,
round(coalesce(sum(social_contribution) FILTER (period = y), 0), 6) AS social_contribution,
round(coalesce(sum(ltips) FILTER (period = y), 0), 6) AS ltips,
round(coalesce(sum(row_cost) FILTER (period = y), 0), 6) AS total_cost,
round(coalesce(sum(premiums) FILTER (period = y), 0), 6) AS total_premiums,
round(coalesce(sum(overtime_hours) FILTER (period = y), 0), 6) AS overtime_hours
