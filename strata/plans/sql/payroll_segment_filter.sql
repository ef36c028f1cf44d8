-- Lines of Operations or Finance, bands BZ/BV/BIV, blue collar.
SELECT row_id, period, entity_function, band, location, Blue_White_Collar
FROM (SELECT DISTINCT ON (row_id) * FROM payroll_lines)
WHERE entity_function IN ('Operations', 'Finance') AND band IN ('BZ', 'BV', 'BIV') AND Blue_White_Collar = 'BC'
