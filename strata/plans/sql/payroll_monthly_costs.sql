-- Cost per month of each pay year, all twelve months.
WITH l AS (SELECT * FROM ({payroll_costed_lines})),
spine AS (SELECT DISTINCT period AS year, m AS month FROM l, range(1, 13) t(m)),
sums AS (SELECT period AS year, month(pay_date) AS month, sum(row_cost) AS c
         FROM l WHERE year(pay_date) = period GROUP BY ALL)
SELECT s.year::INTEGER AS year, s.month::INTEGER AS month, coalesce(c, 0)::DOUBLE AS monthly_cost
FROM spine s LEFT JOIN sums USING (year, month)
