-- Stock rows of calendar month-ends and of the latest date, without repeats.
SELECT DISTINCT * FROM stock_snapshots
WHERE last_day(snapshot_date) = snapshot_date OR snapshot_date = (SELECT max(snapshot_date) FROM stock_snapshots)
