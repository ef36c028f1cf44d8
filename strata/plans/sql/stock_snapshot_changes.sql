-- Each stock position at each run but the first, classified against the previous run.
WITH latest AS (
    SELECT * EXCLUDE (loaded_at) FROM stock_snapshots
    QUALIFY loaded_at = max(loaded_at) OVER (
        PARTITION BY snapshot_date, material, batch, plant, storage_location, special_stock_indicator)
),
clean AS (
    SELECT * FROM (SELECT DISTINCT * FROM latest)
    QUALIFY count(*) OVER (
        PARTITION BY snapshot_date, material, batch, plant, storage_location, special_stock_indicator) = 1
),
runs AS (
    SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date
    FROM (SELECT DISTINCT snapshot_date FROM stock_snapshots)
),
cur AS (
    SELECT c.material, c.batch, c.plant, c.storage_location, c.special_stock_indicator, r.snapshot_date, r.previous_date,
           struct_pack(c.valuation_type, c.unrestricted_stock, c.scheduled_for_delivery, c.restricted_stock) AS v
    FROM clean c JOIN runs r USING (snapshot_date)
),
prev AS (
    SELECT r.snapshot_date, r.previous_date, p.material, p.batch, p.plant, p.storage_location, p.special_stock_indicator, p.v
    FROM runs r JOIN cur p ON p.snapshot_date = r.previous_date
)
SELECT coalesce(c.snapshot_date, p.snapshot_date) AS snapshot_date,
       coalesce(c.previous_date, p.previous_date) AS previous_date,
       CASE WHEN c.snapshot_date IS NULL THEN p.material ELSE c.material END AS material,
       CASE WHEN c.snapshot_date IS NULL THEN p.batch ELSE c.batch END AS batch,
       CASE WHEN c.snapshot_date IS NULL THEN p.plant ELSE c.plant END AS plant,
       CASE WHEN c.snapshot_date IS NULL THEN p.storage_location ELSE c.storage_location END AS storage_location,
       CASE WHEN c.snapshot_date IS NULL THEN p.special_stock_indicator ELSE c.special_stock_indicator END AS special_stock_indicator,
       CASE WHEN p.snapshot_date IS NULL THEN 'inserted'
            WHEN c.snapshot_date IS NULL THEN 'deleted'
            WHEN c.v IS NOT DISTINCT FROM p.v THEN 'unchanged'
            ELSE 'changed' END AS change
FROM (SELECT * FROM cur WHERE previous_date IS NOT NULL) c
FULL JOIN prev p
  ON c.snapshot_date = p.snapshot_date AND c.material IS NOT DISTINCT FROM p.material
 AND c.batch IS NOT DISTINCT FROM p.batch AND c.plant IS NOT DISTINCT FROM p.plant
 AND c.storage_location IS NOT DISTINCT FROM p.storage_location
 AND c.special_stock_indicator IS NOT DISTINCT FROM p.special_stock_indicator
