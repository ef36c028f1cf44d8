-- Costed lines once per (dimension, value) for entity, collar and location.
SELECT l.*, d.dimension, d.value
FROM ({payroll_costed_lines}) l,
     LATERAL (VALUES ('entity', l.entity_function), ('collar', l.Blue_White_Collar), ('location', l.location)) d(dimension, value)
WHERE d.value IS NOT NULL
