-- Hour KPIs of 2024 (main) and 2023 (compare), totals and per FTE; zero when a year has no lines.
WITH l AS (SELECT * FROM ({payroll_costed_lines}) WHERE period IN (2023, 2024)),
s AS (SELECT y.tag, coalesce(sum(fte), 0) fte, coalesce(sum(planned_hours), 0) planned, coalesce(sum(overtime_hours), 0) overtime,
             coalesce(sum(sick_hours), 0) sick, coalesce(sum(holiday_hours), 0) holiday, coalesce(sum(other_absences), 0) other
      FROM (VALUES ('m', 2024), ('c', 2023)) y(tag, yr) LEFT JOIN l ON l.period = y.yr GROUP BY y.tag),
m AS (SELECT tag, fte, planned, overtime, sick, holiday, other, sick + holiday + other AS absence,
             planned + overtime - (sick + holiday + other) AS attendance FROM s),
f AS (SELECT m.*, p.per_fte, CASE WHEN p.per_fte AND fte > 0 THEN fte ELSE 1 END AS k FROM m, (VALUES (false), (true)) p(per_fte)),
v AS (SELECT tag, per_fte, x.metric, x.val
      FROM f, LATERAL (VALUES ('fte', fte), ('planned_hours', planned / k), ('overtime_hours', overtime / k),
                              ('sick_hours', sick / k), ('holiday_hours', holiday / k), ('other_absence_hours', other / k),
                              ('absence_hours', absence / k), ('attendance_hours', attendance / k),
                              ('productivity_pct', CASE WHEN planned + overtime > 0 THEN attendance / (planned + overtime) ELSE 0 END * 100),
                              ('absence_rate_pct', CASE WHEN planned > 0 THEN absence / planned ELSE 0 END * 100)) x(metric, val))
SELECT a.per_fte, a.metric, a.val AS main_value, b.val AS compare_value
FROM v a JOIN v b ON a.per_fte = b.per_fte AND a.metric = b.metric AND a.tag = 'm' AND b.tag = 'c'
