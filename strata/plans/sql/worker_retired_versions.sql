-- Closed worker versions.
SELECT * FROM ({worker_history}) WHERE NOT current_version
