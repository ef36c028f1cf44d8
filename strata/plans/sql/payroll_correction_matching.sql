-- Corrections with the line each one reverses: same worker, opposite amount, paid no later; the latest such line.
WITH l AS (SELECT DISTINCT ON (row_id) * FROM payroll_lines),
matched AS (
    SELECT c.row_id, c.Corporate_ID, c.period, c.pay_date, c.base_salary,
           o.row_id AS reversed_row_id, o.period AS reversed_period, o.pay_date AS reversed_pay_date
    FROM l c LEFT JOIN l o
        ON o.Corporate_ID = c.Corporate_ID AND o.base_salary = -c.base_salary AND o.pay_date <= c.pay_date
    WHERE c.base_salary < 0
    QUALIFY row_number() OVER (PARTITION BY c.row_id ORDER BY o.pay_date DESC NULLS LAST, o.row_id DESC) = 1
)
SELECT *, CASE WHEN reversed_row_id IS NULL THEN 0 ELSE count(*) OVER (PARTITION BY reversed_row_id) END AS times_reversed
FROM matched
