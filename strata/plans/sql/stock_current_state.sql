-- Current version of every stock position in the latest extract.
SELECT * FROM ({stock_history}) WHERE current_version
