-- Line counts per collar within location and pay year.
SELECT period, location, Blue_White_Collar, count(DISTINCT row_id) AS lines
FROM payroll_lines WHERE location IS NOT NULL AND Blue_White_Collar IS NOT NULL GROUP BY ALL
