-- Mean annual cost per FTE from the 2024 payroll, with the present card's hiring cost.
WITH u AS (SELECT * FROM (SELECT DISTINCT * FROM rate_card) QUALIFY count(*) OVER (PARTITION BY entity_function, band, location) = 1),
s AS (SELECT entity_function, band, location, 12 * sum(base_salary) / sum(fte) AS avg_base_salary,
             12 * sum(work_conditions_premium) / sum(fte) AS avg_work_conditions, 12 * sum(overtime_premium) / sum(fte) AS avg_overtime,
             12 * sum(other_premiums) / sum(fte) AS avg_other_premiums, 12 * sum(annual_bonus) / sum(fte) AS avg_annual_bonus,
             12 * sum(profit_sharing) / sum(fte) AS avg_profit_sharing, 12 * sum(social_contribution) / sum(fte) AS avg_social_contribution,
             12 * sum(ltips) / sum(fte) AS avg_ltips, 12 * sum(planned_hours) / sum(fte) AS avg_planned_hours
      FROM ({payroll_lines_clean}) WHERE period = 2024 AND entity_function IS NOT NULL AND band IS NOT NULL AND location IS NOT NULL
      GROUP BY ALL HAVING sum(fte) > 0)
SELECT s.*, u.avg_hiring_cost FROM s LEFT JOIN u USING (entity_function, band, location)
