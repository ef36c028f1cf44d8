-- Closed stock versions.
SELECT * FROM ({stock_history}) WHERE NOT current_version
