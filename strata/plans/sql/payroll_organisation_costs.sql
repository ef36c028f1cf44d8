-- Payroll cost by the organisation and cost centre of the worker's latest state on the pay date.
WITH w AS (SELECT Corporate_ID, snapshot_date, Supervisory_Organisation_ID AS o, Cost_Center_Code AS c, true AS assigned FROM ({worker_clean_rows})),
l AS (SELECT *, coalesce(pay_date::DATE, DATE '0001-01-01') AS paid FROM ({payroll_costed_lines}))
SELECT period, coalesce(assigned, false) AS assigned, o AS Supervisory_Organisation_ID, c AS Cost_Center_Code, count(*) AS lines,
       sum(fte) AS fte, sum(overtime_hours) AS overtime_hours, sum(row_cost) AS total_cost
FROM l ASOF LEFT JOIN w ON l.Corporate_ID = w.Corporate_ID AND l.paid >= w.snapshot_date
GROUP BY ALL
