-- Stock versions valid on 15 July 2024.
SELECT * FROM ({stock_history}) WHERE DATE '2024-07-15' BETWEEN valid_from AND valid_to
