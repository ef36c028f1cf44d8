-- Planned plus overtime minus absence equals attendance, totals and per FTE.
WITH s AS ({payroll_period_sums}),
f AS (SELECT s.*, p.per_fte, CASE WHEN p.per_fte AND fte > 0 THEN fte ELSE 1 END AS k FROM s, (VALUES (false), (true)) p(per_fte)),
st AS (
    SELECT period, per_fte, x.step, x.label, x.kind, x.a / k AS amount
    FROM f, LATERAL (VALUES (1, 'planned_hours', 'add', planned), (2, 'overtime_hours', 'add', overtime),
                            (3, 'absence_hours', 'add', -(sick + holiday + other)),
                            (4, 'attendance_hours', 'total', planned + overtime - (sick + holiday + other))) x(step, label, kind, a))
SELECT period, per_fte, step, label, kind, amount,
       CASE WHEN kind = 'total' THEN amount
            ELSE sum(CASE WHEN kind = 'add' THEN amount ELSE 0 END) OVER (PARTITION BY period, per_fte ORDER BY step) END AS running_total
FROM st
