-- Year-over-year growth of each cost and total cost.
WITH s AS ({payroll_period_sums}),
j AS (SELECT n.period, x.category, x.old, x.new
      FROM s n JOIN s o ON n.period = o.period + 1,
      LATERAL (VALUES ('base_salary', o.base_salary, n.base_salary),
                      ('work_conditions_premium', o.work_conditions_premium, n.work_conditions_premium),
                      ('overtime_premium', o.overtime_premium, n.overtime_premium),
                      ('other_premiums', o.other_premiums, n.other_premiums),
                      ('annual_bonus', o.annual_bonus, n.annual_bonus),
                      ('profit_sharing', o.profit_sharing, n.profit_sharing),
                      ('social_contribution', o.social_contribution, n.social_contribution),
                      ('ltips', o.ltips, n.ltips), ('total_cost', o.cost, n.cost)) x(category, old, new))
SELECT period, category, old, new,
       CASE WHEN old <> 0 THEN (new - old) / old * 100 WHEN new = 0 THEN 0 ELSE 'inf'::DOUBLE END AS growth_pct,
       CASE WHEN old = 0 AND new <> 0 THEN 'from_zero' WHEN new > old THEN 'up' WHEN new < old THEN 'down' ELSE 'flat' END AS trend
FROM j
