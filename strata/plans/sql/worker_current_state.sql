-- Current version of every worker present in the latest snapshot.
SELECT * FROM ({worker_history}) WHERE current_version
