-- Locations of 2023 and 2024 with the years they occur in.
SELECT location, bool_or(period = 2023) AS in_2023, bool_or(period = 2024) AS in_2024
FROM payroll_lines WHERE period IN (2023, 2024) AND location IS NOT NULL GROUP BY location
