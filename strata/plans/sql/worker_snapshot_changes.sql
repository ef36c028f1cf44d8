-- Each worker at each run but the first, classified against the previous run.
WITH clean AS (
    {worker_clean_rows}
),
runs AS (
    SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date
    FROM (SELECT DISTINCT snapshot_date FROM worker_snapshots)
),
vals AS (
    SELECT Corporate_ID, snapshot_date,
           struct_pack(*COLUMNS(* EXCLUDE (Corporate_ID, snapshot_date, Effective_Date))) AS v
    FROM clean
),
cur AS (
    SELECT c.Corporate_ID, r.snapshot_date, r.previous_date, c.v
    FROM vals c JOIN runs r USING (snapshot_date)
),
prev AS (
    SELECT r.snapshot_date, r.previous_date, p.Corporate_ID, p.v
    FROM runs r JOIN cur p ON p.snapshot_date = r.previous_date
)
SELECT coalesce(c.snapshot_date, p.snapshot_date) AS snapshot_date,
       coalesce(c.previous_date, p.previous_date) AS previous_date,
       coalesce(c.Corporate_ID, p.Corporate_ID) AS Corporate_ID,
       CASE WHEN p.Corporate_ID IS NULL THEN 'inserted'
            WHEN c.Corporate_ID IS NULL THEN 'deleted'
            WHEN c.v IS NOT DISTINCT FROM p.v THEN 'unchanged'
            ELSE 'changed' END AS change
FROM (SELECT * FROM cur WHERE previous_date IS NOT NULL) c
FULL JOIN prev p ON c.snapshot_date = p.snapshot_date AND c.Corporate_ID = p.Corporate_ID
