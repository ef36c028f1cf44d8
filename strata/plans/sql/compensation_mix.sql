-- Share of each cost group in the average package per entity or band.
WITH a AS ({compensation_averages}),
t AS (SELECT *, mean_base + mean_premiums + mean_bonuses + mean_social + mean_ltips AS tot FROM a)
SELECT period, dimension, value, c.component, CASE WHEN tot <> 0 THEN c.m / tot END AS share
FROM t, LATERAL (VALUES ('base', mean_base), ('premiums', mean_premiums), ('bonuses', mean_bonuses),
                        ('social', mean_social), ('ltips', mean_ltips)) c(component, m)
