-- Planned plus regular variance plus overtime equals actual hours.
WITH s AS ({payroll_period_sums}),
st AS (
    SELECT period, x.step, x.label, x.kind, x.a AS amount
    FROM s, LATERAL (VALUES (1, 'planned_hours', 'add', planned), (2, 'regular_variance', 'add', actual - planned - overtime),
                            (3, 'overtime_hours', 'add', overtime), (4, 'actual_hours', 'total', actual)) x(step, label, kind, a))
SELECT period, step, label, kind, amount,
       CASE WHEN kind = 'total' THEN amount
            ELSE sum(CASE WHEN kind = 'add' THEN amount ELSE 0 END) OVER (PARTITION BY period ORDER BY step) END AS running_total
FROM st
