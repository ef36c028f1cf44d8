-- 2024 against 2023 for every entity x band group x collar selection, NULL meaning all lines.
WITH l AS (SELECT *, CASE WHEN band IN ('BZ', 'BV', 'BIV') THEN 'below_biii' WHEN band IN ('BIII', 'BII', 'undefined') THEN 'biii_plus' END AS bg
           FROM ({payroll_costed_lines}) WHERE period IN (2023, 2024)),
x AS (SELECT l.*, e.v AS e, b.v AS b, c.v AS c FROM l,
         LATERAL (SELECT entity_function AS v WHERE entity_function IS NOT NULL UNION ALL SELECT NULL) e,
         LATERAL (SELECT bg AS v WHERE bg IS NOT NULL UNION ALL SELECT NULL) b,
         LATERAL (SELECT Blue_White_Collar AS v WHERE Blue_White_Collar IS NOT NULL UNION ALL SELECT NULL) c),
s AS (SELECT e, b, c, y, {segment_year_sums} FROM x, (VALUES (2023), (2024)) v(y) GROUP BY ALL),
r AS (SELECT *, CASE WHEN overtime_hours > 0 THEN overtime_premium / overtime_hours ELSE 0 END AS premium_per_overtime_hour,
             CASE WHEN total_cost > 0 THEN total_premiums / total_cost * 100 ELSE 0 END AS premium_share_pct FROM s),
u AS (UNPIVOT r ON COLUMNS(* EXCLUDE (e, b, c, y)) INTO NAME metric VALUE v),
p AS (SELECT e, b, c, metric, max(v) FILTER (y = 2023) AS old, max(v) FILTER (y = 2024) AS new FROM u GROUP BY ALL)
SELECT e AS entity_function, b AS band_group, c AS Blue_White_Collar, metric, old, new, new - old AS change,
       CASE WHEN old <> 0 THEN (new - old) / old * 100 WHEN new = 0 THEN 0 ELSE 'inf'::DOUBLE END AS growth_pct
FROM p
