-- All columns of the normalised lines.
SELECT * FROM ({payroll_lines_clean})
