-- Worker history with the names of the fields that differ from the version before.
WITH h AS ({worker_history}),
f AS (UNPIVOT (SELECT Corporate_ID, valid_from, coalesce(COLUMNS(* EXCLUDE (Corporate_ID, valid_from, valid_to, current_version))::VARCHAR, '~null~') FROM h)
      ON COLUMNS(* EXCLUDE (Corporate_ID, valid_from)) INTO NAME field VALUE v),
d AS (SELECT *, lag(v) OVER (PARTITION BY Corporate_ID, field ORDER BY valid_from) AS before FROM f),
o AS (SELECT column_name AS field, column_index AS position FROM duckdb_columns() WHERE table_name = 'worker_snapshots'),
n AS (SELECT Corporate_ID, valid_from, bool_and(before IS NULL) AS is_first,
             string_agg(field, ', ' ORDER BY position) FILTER (v <> before) AS fields
      FROM d JOIN o USING (field) GROUP BY ALL)
SELECT h.*, CASE WHEN is_first THEN 'First Version' WHEN fields IS NULL THEN 'Returned' ELSE 'Changed: ' || fields END AS Note
FROM h JOIN n USING (Corporate_ID, valid_from)
