-- Monthly stock bridge per plant and material, from every key's quantity at every run (0 where it is absent).
WITH runs AS (
    SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS n,
           CAST(date_trunc('month', snapshot_date) AS DATE) AS month
    FROM (SELECT DISTINCT snapshot_date FROM stock_snapshots)
),
clean AS ({stock_clean_rows}),
keys AS (SELECT DISTINCT material, batch, plant, storage_location, special_stock_indicator FROM clean),
grid AS (
    SELECT k.plant, k.material, r.n, r.month, c.snapshot_date IS NOT NULL AS present,
           coalesce(c.unrestricted_stock, 0) AS q,
           lag(coalesce(c.unrestricted_stock, 0)) OVER w AS before, lag(c.snapshot_date IS NOT NULL) OVER w AS was
    FROM keys k CROSS JOIN runs r LEFT JOIN clean c
        ON c.snapshot_date = r.snapshot_date AND c.material = k.material AND c.plant = k.plant
        AND c.storage_location = k.storage_location AND c.batch IS NOT DISTINCT FROM k.batch
        AND c.special_stock_indicator IS NOT DISTINCT FROM k.special_stock_indicator
    WINDOW w AS (PARTITION BY k.material, k.batch, k.plant, k.storage_location, k.special_stock_indicator ORDER BY r.n)
),
ends AS (SELECT month, min(n) AS first_run, max(n) AS last_run FROM runs GROUP BY month)
SELECT month, plant, material,
       sum(CASE WHEN n = first_run THEN coalesce(before, q) ELSE 0 END)::DOUBLE AS opening,
       sum(greatest(q - coalesce(before, q), 0))::DOUBLE AS receipts,
       sum(greatest(coalesce(before, q) - q, 0))::DOUBLE AS issues,
       sum(CASE WHEN n = last_run THEN q ELSE 0 END)::DOUBLE AS closing
FROM grid JOIN ends USING (month)
GROUP BY month, plant, material
HAVING bool_or(present) OR bool_or(n = first_run AND coalesce(was, false))
