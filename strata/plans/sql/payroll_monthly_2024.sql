-- Actual cost per month of 2024 from 2024-period lines.
SELECT m AS month, coalesce((SELECT sum(row_cost) FROM ({payroll_costed_lines}) l
                             WHERE l.period = 2024 AND year(l.pay_date) = 2024 AND month(l.pay_date) = m), 0) AS actual_cost
FROM range(1, 13) t(m)
