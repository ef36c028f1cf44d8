-- Newest worker snapshot (as delivered) stacked on the de-duplicated historic rows.
SELECT * FROM worker_snapshots WHERE snapshot_date = (SELECT max(snapshot_date) FROM worker_snapshots)
UNION ALL
SELECT * FROM (SELECT DISTINCT * FROM worker_snapshots
               WHERE snapshot_date IS DISTINCT FROM (SELECT max(snapshot_date) FROM worker_snapshots))
