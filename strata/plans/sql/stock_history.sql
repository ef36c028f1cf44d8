-- Full type 2 history of stock positions; NULL key parts match NULL.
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
    SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS run_no, count(*) OVER () AS last_run
    FROM (SELECT DISTINCT snapshot_date FROM stock_snapshots)
),
keyed AS (
    SELECT c.*, r.run_no, r.last_run,
           struct_pack(c.valuation_type, c.unrestricted_stock, c.scheduled_for_delivery, c.restricted_stock) AS v
    FROM clean c JOIN runs r USING (snapshot_date)
),
marked AS (
    SELECT *,
           CASE WHEN lag(run_no) OVER w = run_no - 1 AND lag(v) OVER w IS NOT DISTINCT FROM v THEN 0 ELSE 1 END AS start
    FROM keyed
    WINDOW w AS (PARTITION BY material, batch, plant, storage_location, special_stock_indicator ORDER BY run_no)
),
numbered AS (
    SELECT *, sum(start) OVER (
        PARTITION BY material, batch, plant, storage_location, special_stock_indicator ORDER BY run_no) AS version
    FROM marked
)
SELECT material, batch, plant, storage_location, special_stock_indicator,
       arg_min_null(material_description, run_no) AS material_description,
       arg_min_null(base_unit, run_no) AS base_unit,
       arg_min_null(valuation_type, run_no) AS valuation_type,
       arg_min_null(unrestricted_stock, run_no) AS unrestricted_stock,
       arg_min_null(scheduled_for_delivery, run_no) AS scheduled_for_delivery,
       arg_min_null(restricted_stock, run_no) AS restricted_stock,
       min(snapshot_date) AS valid_from, max(snapshot_date) AS valid_to,
       max(run_no) = max(last_run) AS current_version
FROM numbered
GROUP BY material, batch, plant, storage_location, special_stock_indicator, version
