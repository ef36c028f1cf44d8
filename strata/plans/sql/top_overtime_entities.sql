-- Ten entities with most overtime hours per pay year.
WITH e AS (SELECT period, entity_function, sum(overtime_hours) AS overtime_hours
           FROM ({payroll_costed_lines}) WHERE entity_function IS NOT NULL GROUP BY ALL HAVING sum(overtime_hours) > 0),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY period ORDER BY overtime_hours DESC, entity_function) AS INTEGER) AS rank FROM e)
SELECT period, rank, entity_function, overtime_hours FROM r WHERE rank <= 10
