-- Counts of stock snapshot rows a merge cannot classify cleanly.
WITH pairs AS (
    SELECT snapshot_date, material, batch, plant, storage_location, special_stock_indicator, count(*) AS n,
           count(DISTINCT struct_pack(material_description, base_unit, valuation_type, unrestricted_stock,
                                      scheduled_for_delivery, restricted_stock)) AS bodies
    FROM stock_snapshots
    GROUP BY ALL
)
SELECT 'repeated_rows' AS "check", (SELECT count(*) FROM stock_snapshots) - (SELECT count(*) FROM (SELECT DISTINCT * FROM stock_snapshots)) AS "rows"
UNION ALL
SELECT 'duplicate_key_pairs', count(*) FROM pairs WHERE n > 1
UNION ALL
SELECT 'conflicting_key_pairs', count(*) FROM pairs WHERE n > 1 AND bodies > 1
