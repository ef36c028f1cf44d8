-- Delimited key and tracking strings of every conformed worker row.
WITH c AS ({worker_snapshot_conform})
SELECT snapshot_date, coalesce(Corporate_ID, '') AS idHash,
       concat_ws('_!#!_', *COLUMNS(* EXCLUDE (snapshot_date, Effective_Date, loaded_at, Corporate_ID))) AS trackingHash
FROM c
