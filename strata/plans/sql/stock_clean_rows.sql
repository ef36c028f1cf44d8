-- Cleaned stock rows: per (date, key) the latest load, repeats once, and no key whose latest rows differ.
WITH latest AS (
    SELECT * EXCLUDE (loaded_at) FROM stock_snapshots
    QUALIFY loaded_at = max(loaded_at) OVER (
        PARTITION BY snapshot_date, material, batch, plant, storage_location, special_stock_indicator)
)
SELECT * FROM (SELECT DISTINCT * FROM latest)
QUALIFY count(*) OVER (
    PARTITION BY snapshot_date, material, batch, plant, storage_location, special_stock_indicator) = 1
