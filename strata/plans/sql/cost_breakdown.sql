-- Eight costs per pay year with percentage shares.
WITH s AS ({payroll_period_sums})
SELECT period, c.category, c.amount,
       CASE WHEN cost > 0 THEN c.amount / cost * 100 ELSE 0 END AS pct
FROM s, LATERAL (VALUES ('base_salary', base_salary), ('work_conditions_premium', work_conditions_premium),
                        ('overtime_premium', overtime_premium), ('other_premiums', other_premiums),
                        ('annual_bonus', annual_bonus), ('profit_sharing', profit_sharing),
                        ('social_contribution', social_contribution), ('ltips', ltips)) c(category, amount)
