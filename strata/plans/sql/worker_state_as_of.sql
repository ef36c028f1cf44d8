-- Worker versions valid on 2024-07-15.
SELECT * FROM ({worker_history}) WHERE valid_from <= DATE '2024-07-15' AND DATE '2024-07-15' <= valid_to
