-- Share of each premium type per pay year.
WITH s AS ({payroll_period_sums})
SELECT period, x.premium, x.amount,
       CASE WHEN work_conditions_premium + overtime_premium + other_premiums > 0
            THEN x.amount / (work_conditions_premium + overtime_premium + other_premiums) ELSE 0 END AS share
FROM s, LATERAL (VALUES ('work_conditions_premium', work_conditions_premium), ('overtime_premium', overtime_premium),
                        ('other_premiums', other_premiums)) x(premium, amount)
