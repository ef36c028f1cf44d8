-- Headline metrics for every entity x band group x collar selection.
WITH l AS (
    SELECT *, CASE WHEN band IN ('BZ', 'BV', 'BIV') THEN 'below_biii'
                   WHEN band IN ('BIII', 'BII', 'undefined') THEN 'biii_plus' END AS bg
    FROM ({payroll_costed_lines})),
x AS (
    SELECT l.*, e.v AS entity, b.v AS band_group, c.v AS collar
    FROM l,
         LATERAL (SELECT entity_function AS v WHERE entity_function IS NOT NULL UNION ALL SELECT 'ALL') e,
         LATERAL (SELECT bg AS v WHERE bg IS NOT NULL UNION ALL SELECT 'ALL') b,
         LATERAL (SELECT Blue_White_Collar AS v WHERE Blue_White_Collar IS NOT NULL UNION ALL SELECT 'ALL') c)
SELECT period, entity, band_group, collar, count(DISTINCT row_id) AS lines, sum(row_cost) AS total_cost,
       sum(fte) AS total_fte, CASE WHEN sum(fte) > 0 THEN sum(row_cost) / sum(fte) ELSE 0 END AS fte_costs,
       sum(premiums) AS total_premiums, sum(overtime_hours) AS overtime_hours
FROM x GROUP BY ALL
