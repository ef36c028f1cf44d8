-- Worker history over the month-end retained snapshots, dated by their effective date.
WITH kept AS ({worker_month_end_retention}),
c AS (SELECT * EXCLUDE (Job_Code_Canada) REPLACE (CAST(Is_Manager AS VARCHAR) AS Is_Manager,
             CAST(CAST(trunc(Full_Time_Equivalent_Percentage) AS INTEGER) AS VARCHAR) AS Full_Time_Equivalent_Percentage)
      FROM kept WHERE Corporate_ID IS NOT NULL),
t AS (SELECT * EXCLUDE (loaded_at) FROM c QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY Effective_Date, Corporate_ID)),
k AS (SELECT * FROM (SELECT DISTINCT * FROM t) QUALIFY count(*) OVER (PARTITION BY Effective_Date, Corporate_ID) = 1),
r AS (SELECT Effective_Date, row_number() OVER (ORDER BY Effective_Date) AS n, count(*) OVER () AS last FROM (SELECT DISTINCT Effective_Date FROM kept)),
v AS (SELECT Corporate_ID, Effective_Date AS d, n, last, struct_pack(*COLUMNS(k.* EXCLUDE (Corporate_ID, Effective_Date, snapshot_date))) AS v
      FROM k JOIN r USING (Effective_Date)),
s AS (SELECT *, CASE WHEN lag(n) OVER w = n - 1 AND lag(v) OVER w IS NOT DISTINCT FROM v THEN 0 ELSE 1 END AS start FROM v
      WINDOW w AS (PARTITION BY Corporate_ID ORDER BY n)),
g AS (SELECT *, sum(start) OVER (PARTITION BY Corporate_ID ORDER BY n) AS version FROM s),
h AS (SELECT Corporate_ID, arg_min_null(v, n) AS v, min(d) AS valid_from, max(d) AS valid_to, max(n) = max(last) AS current_version
      FROM g GROUP BY Corporate_ID, version)
SELECT Corporate_ID, v.*, valid_from, valid_to, current_version FROM h
