-- Hourly base pay of women and men in 2024 per entity and band, for each alone and overall.
WITH told AS (
    SELECT Corporate_ID, Gender FROM worker_snapshots WHERE Gender IS NOT NULL
    QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY Corporate_ID)
),
genders AS (
    SELECT Corporate_ID, min(Gender) AS gender FROM told GROUP BY Corporate_ID
    HAVING count(DISTINCT Gender) = 1 AND min(Gender) IN ('Female', 'Male')
),
l AS (SELECT * FROM ({payroll_lines_clean}) JOIN genders USING (Corporate_ID) WHERE period = 2024),
selections AS (
    SELECT NULL AS e, NULL AS b, * FROM l
    UNION ALL SELECT entity_function, NULL, * FROM l WHERE entity_function IS NOT NULL
    UNION ALL SELECT NULL, band, * FROM l WHERE band IS NOT NULL
    UNION ALL SELECT entity_function, band, * FROM l WHERE entity_function IS NOT NULL AND band IS NOT NULL
),
pay AS (
    SELECT e, b, gender, sum(base_salary) / sum(planned_hours) AS pay
    FROM selections GROUP BY e, b, gender, Corporate_ID HAVING sum(planned_hours) > 0
),
s AS (
    SELECT e AS entity_function, b AS band,
           count(*) FILTER (gender = 'Female') AS women, count(*) FILTER (gender = 'Male') AS men,
           avg(pay) FILTER (gender = 'Female') AS mean_women, avg(pay) FILTER (gender = 'Male') AS mean_men,
           median(pay) FILTER (gender = 'Female') AS median_women, median(pay) FILTER (gender = 'Male') AS median_men
    FROM pay GROUP BY e, b
)
SELECT *, CASE WHEN mean_men > 0 THEN (mean_men - mean_women) / mean_men * 100 END AS mean_gap_pct,
       CASE WHEN median_men > 0 THEN (median_men - median_women) / median_men * 100 END AS median_gap_pct
FROM s
