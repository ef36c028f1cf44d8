-- Premium changes against the prior pay year.
WITH s AS (SELECT *, work_conditions_premium + overtime_premium + other_premiums AS prem,
                  CASE WHEN overtime > 0 THEN overtime_premium / overtime ELSE 0 END AS per_hour,
                  CASE WHEN cost > 0 THEN (work_conditions_premium + overtime_premium + other_premiums) / cost ELSE 0 END * 100 AS share
           FROM ({payroll_period_sums}))
SELECT n.period,
       CASE WHEN o.prem <> 0 THEN n.prem / o.prem - 1 WHEN n.prem = 0 THEN 0 ELSE 'inf'::DOUBLE END AS premiums_change,
       CASE WHEN o.overtime <> 0 THEN n.overtime / o.overtime - 1 WHEN n.overtime = 0 THEN 0 ELSE 'inf'::DOUBLE END AS overtime_hours_change,
       CASE WHEN o.per_hour <> 0 THEN n.per_hour / o.per_hour - 1 WHEN n.per_hour = 0 THEN 0 ELSE 'inf'::DOUBLE END AS premium_per_overtime_hour_change,
       n.share - o.share AS share_point_change
FROM s n JOIN s o ON n.period = o.period + 1
