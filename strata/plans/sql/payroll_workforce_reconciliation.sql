-- Months of 2024 in which payroll lines and worker snapshots disagree, and 2024 lines without a pay date.
WITH l AS (SELECT * FROM ({payroll_costed_lines}) WHERE Corporate_ID IS NOT NULL),
paid AS (
    SELECT CAST(date_trunc('month', pay_date) AS DATE) AS month, Corporate_ID, band, round(fte * 100)::BIGINT AS fte, row_cost
    FROM l WHERE year(pay_date) = 2024
),
employed AS (
    SELECT DISTINCT CAST(date_trunc('month', snapshot_date) AS DATE) AS month, Corporate_ID, Band AS band,
           trunc(Full_Time_Equivalent_Percentage)::BIGINT AS fte
    FROM worker_snapshots WHERE year(snapshot_date) = 2024 AND Corporate_ID IS NOT NULL
),
p AS (SELECT month, Corporate_ID, count(*) AS lines, sum(row_cost) AS total_cost FROM paid GROUP BY ALL),
e AS (SELECT DISTINCT month, Corporate_ID FROM employed),
both_sides AS (SELECT * FROM p SEMI JOIN e USING (month, Corporate_ID))
SELECT month, Corporate_ID, 'paid_not_employed' AS finding, lines, total_cost FROM p ANTI JOIN e USING (month, Corporate_ID)
UNION ALL
SELECT month, Corporate_ID, 'employed_not_paid', 0, 0 FROM e ANTI JOIN p USING (month, Corporate_ID)
UNION ALL
SELECT month, Corporate_ID, 'band_differs', lines, total_cost FROM both_sides
ANTI JOIN (SELECT month, Corporate_ID FROM paid JOIN employed USING (month, Corporate_ID, band)) USING (month, Corporate_ID)
UNION ALL
SELECT month, Corporate_ID, 'fte_differs', lines, total_cost FROM both_sides
ANTI JOIN (SELECT month, Corporate_ID FROM paid JOIN employed USING (month, Corporate_ID, fte)) USING (month, Corporate_ID)
UNION ALL
SELECT NULL, Corporate_ID, 'undated', count(*), sum(row_cost) FROM l WHERE period = 2024 AND pay_date IS NULL GROUP BY Corporate_ID
