-- A new worker history from the earliest snapshot alone.
SELECT * EXCLUDE (snapshot_date, Effective_Date),
       snapshot_date AS valid_from, snapshot_date AS valid_to, true AS current_version
FROM ({worker_clean_rows})
WHERE snapshot_date = (SELECT min(snapshot_date) FROM worker_snapshots)
