-- Counts of worker snapshot rows a merge cannot classify cleanly.
WITH pairs AS (
    SELECT snapshot_date, Corporate_ID, count(*) AS n,
           count(DISTINCT struct_pack(*COLUMNS(* EXCLUDE (snapshot_date, Corporate_ID, loaded_at)))) AS bodies
    FROM worker_snapshots
    GROUP BY ALL
)
SELECT 'null_key_rows' AS "check", (SELECT count(*) FROM worker_snapshots WHERE Corporate_ID IS NULL) AS "rows"
UNION ALL
SELECT 'repeated_rows', (SELECT count(*) FROM worker_snapshots) - (SELECT count(*) FROM (SELECT DISTINCT * FROM worker_snapshots))
UNION ALL
SELECT 'duplicate_key_pairs', count(*) FROM pairs WHERE Corporate_ID IS NOT NULL AND n > 1
UNION ALL
SELECT 'conflicting_key_pairs', count(*) FROM pairs WHERE Corporate_ID IS NOT NULL AND n > 1 AND bodies > 1
