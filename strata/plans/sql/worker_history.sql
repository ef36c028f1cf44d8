-- Full type 2 history of the worker records: one row per version.
WITH clean AS (
    {worker_clean_rows}
),
runs AS (
    SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS run_no, count(*) OVER () AS last_run
    FROM (SELECT DISTINCT snapshot_date FROM worker_snapshots)
),
keyed AS (
    SELECT c.Corporate_ID, c.snapshot_date, r.run_no, r.last_run, c.v
    FROM (SELECT Corporate_ID, snapshot_date,
                 struct_pack(*COLUMNS(* EXCLUDE (Corporate_ID, snapshot_date, Effective_Date))) AS v
          FROM clean) c
    JOIN runs r USING (snapshot_date)
),
marked AS (
    SELECT *,
           CASE WHEN lag(run_no) OVER w = run_no - 1 AND lag(v) OVER w IS NOT DISTINCT FROM v THEN 0 ELSE 1 END AS start
    FROM keyed
    WINDOW w AS (PARTITION BY Corporate_ID ORDER BY run_no)
),
numbered AS (
    SELECT *, sum(start) OVER (PARTITION BY Corporate_ID ORDER BY run_no) AS version FROM marked
),
versions AS (
    SELECT Corporate_ID, arg_min_null(v, run_no) AS v, min(snapshot_date) AS valid_from, max(snapshot_date) AS valid_to,
           max(run_no) = max(last_run) AS current_version
    FROM numbered
    GROUP BY Corporate_ID, version
)
SELECT Corporate_ID, v.*, valid_from, valid_to, current_version FROM versions
