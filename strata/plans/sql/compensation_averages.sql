-- Mean cost groups and line cost per entity or band and pay year.
SELECT period, d.dimension, d.value, avg(base) AS mean_base, avg(premiums) AS mean_premiums, avg(bonuses) AS mean_bonuses,
       avg(social) AS mean_social, avg(ltips_group) AS mean_ltips, avg(row_cost) AS mean_row_cost
FROM ({payroll_costed_lines}) l,
     LATERAL (VALUES ('entity', l.entity_function), ('band', l.band)) d(dimension, value)
WHERE d.value IS NOT NULL GROUP BY ALL
