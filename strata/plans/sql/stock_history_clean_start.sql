-- A new stock history from the earliest extract alone.
SELECT material, batch, plant, storage_location, special_stock_indicator,
       material_description, base_unit, valuation_type,
       unrestricted_stock, scheduled_for_delivery, restricted_stock,
       snapshot_date AS valid_from, snapshot_date AS valid_to, true AS current_version
FROM ({stock_clean_rows})
WHERE snapshot_date = (SELECT min(snapshot_date) FROM stock_snapshots)
