-- Cleaned worker snapshot rows: conformed, NULL keys dropped, one row per
-- (snapshot_date, Corporate_ID) from the latest load, conflicting re-sends dropped.
WITH conformed AS (
    SELECT * EXCLUDE (Job_Code_Canada) REPLACE (
        CAST(Is_Manager AS VARCHAR) AS Is_Manager,
        CAST(CAST(trunc(Full_Time_Equivalent_Percentage) AS INTEGER) AS VARCHAR) AS Full_Time_Equivalent_Percentage)
    FROM worker_snapshots
    WHERE Corporate_ID IS NOT NULL
),
latest AS (
    SELECT * EXCLUDE (loaded_at) FROM conformed
    QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY snapshot_date, Corporate_ID)
)
SELECT * FROM (SELECT DISTINCT * FROM latest)
QUALIFY count(*) OVER (PARTITION BY snapshot_date, Corporate_ID) = 1
