-- Cost change from 2023 to 2024 per segment by workforce size, mix and cost per FTE.
WITH s AS (
    SELECT entity_function, band, location,
           round(coalesce(sum(row_cost) FILTER (period = 2023), 0), 6) AS old_cost,
           round(coalesce(sum(row_cost) FILTER (period = 2024), 0), 6) AS new_cost,
           round(coalesce(sum(fte) FILTER (period = 2023), 0), 6) AS old_fte,
           round(coalesce(sum(fte) FILTER (period = 2024), 0), 6) AS new_fte
    FROM ({payroll_costed_lines}) WHERE period IN (2023, 2024) GROUP BY ALL
), r AS (
    SELECT *,
           CASE WHEN sum(old_fte) OVER () = 0 THEN 1 ELSE sum(new_fte) OVER () / sum(old_fte) OVER () END AS g,
           CASE WHEN old_fte > 0 THEN old_cost / old_fte WHEN new_fte > 0 THEN new_cost / new_fte ELSE 0 END AS r
    FROM s
)
SELECT entity_function, band, location, old_cost, new_cost, old_fte, new_fte,
       (g - 1) * old_cost AS size_effect, new_fte * r - g * old_cost AS mix_effect, new_cost - new_fte * r AS rate_effect
FROM r
