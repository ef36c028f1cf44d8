-- Plan lines with their unique matching rate card row (NULL rates when unmatched).
WITH d AS (SELECT DISTINCT * FROM rate_card),
u AS (SELECT entity_function, band, location, coalesce(COLUMNS('^avg_'), 0) FROM d QUALIFY count(*) OVER (PARTITION BY entity_function, band, location) = 1)
SELECT p.*, u.avg_base_salary, u.avg_work_conditions, u.avg_overtime, u.avg_other_premiums, u.avg_annual_bonus,
       u.avg_profit_sharing, u.avg_social_contribution, u.avg_ltips, u.avg_planned_hours, u.avg_hiring_cost,
       u.entity_function IS NOT NULL AS matched,
       u.avg_base_salary + u.avg_work_conditions + u.avg_overtime + u.avg_other_premiums + u.avg_annual_bonus
         + u.avg_profit_sharing + u.avg_social_contribution + u.avg_ltips AS rate8
FROM hiring_plans p LEFT JOIN u USING (entity_function, band, location)
