-- Hour totals and rates per pay year, as totals and per FTE.
WITH s AS ({payroll_period_sums}),
m AS (SELECT period, fte, planned, overtime, sick, holiday, other, sick + holiday + other AS absence,
             planned + overtime - (sick + holiday + other) AS attendance FROM s),
f AS (SELECT m.*, p.per_fte, CASE WHEN p.per_fte AND fte > 0 THEN fte ELSE 1 END AS k
      FROM m, (VALUES (false), (true)) p(per_fte))
SELECT period, per_fte, fte, planned / k AS planned_hours, overtime / k AS overtime_hours, sick / k AS sick_hours,
       holiday / k AS holiday_hours, other / k AS other_absence_hours, absence / k AS absence_hours,
       attendance / k AS attendance_hours,
       CASE WHEN planned + overtime > 0 THEN attendance / (planned + overtime) ELSE 0 END * 100 AS productivity_pct,
       CASE WHEN planned > 0 THEN absence / planned ELSE 0 END * 100 AS absence_rate_pct
FROM f
