-- Distinct values of each segment column.
SELECT DISTINCT d.dimension, d.value
FROM payroll_lines l,
     LATERAL (VALUES ('entity', l.entity_function), ('band', l.band), ('location', l.location), ('collar', l.Blue_White_Collar)) d(dimension, value)
WHERE d.value IS NOT NULL
