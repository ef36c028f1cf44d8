-- Bridge from base salary to total cost per FTE.
WITH s AS ({payroll_period_sums}),
st AS (
    SELECT period, x.step, x.label, x.kind, CASE WHEN fte > 0 THEN x.a / fte ELSE 0 END AS amount
    FROM s, LATERAL (VALUES (1, 'base_salary', 'add', base_salary), (2, 'work_conditions_premium', 'add', work_conditions_premium),
                            (3, 'overtime_premium', 'add', overtime_premium), (4, 'bonus_and_profit_sharing', 'add', annual_bonus + profit_sharing),
                            (5, 'other_premiums', 'add', other_premiums), (6, 'social_contribution', 'add', social_contribution),
                            (7, 'ltips', 'add', ltips), (8, 'total', 'total', cost)) x(step, label, kind, a))
SELECT period, step, label, kind, amount,
       CASE WHEN kind = 'total' THEN amount
            ELSE sum(CASE WHEN kind = 'add' THEN amount ELSE 0 END) OVER (PARTITION BY period ORDER BY step) END AS running_total
FROM st
