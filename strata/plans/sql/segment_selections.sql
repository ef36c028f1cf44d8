-- Costed lines once for every selection they count in; NULL stands for all lines.
SELECT l.* EXCLUDE (entity_function, Blue_White_Collar), e.v AS entity_function, b.v AS band_group, c.v AS Blue_White_Collar
FROM (SELECT *, CASE WHEN band IN ('BZ', 'BV', 'BIV') THEN 'below_biii'
                     WHEN band IN ('BIII', 'BII', 'undefined') THEN 'biii_plus' END AS bg
      FROM ({payroll_costed_lines})) l,
     LATERAL (SELECT entity_function AS v WHERE entity_function IS NOT NULL UNION ALL SELECT NULL) e,
     LATERAL (SELECT bg AS v WHERE bg IS NOT NULL UNION ALL SELECT NULL) b,
     LATERAL (SELECT Blue_White_Collar AS v WHERE Blue_White_Collar IS NOT NULL UNION ALL SELECT NULL) c
