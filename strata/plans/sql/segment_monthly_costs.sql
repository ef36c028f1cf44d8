-- Cost per month for every selection with a line in the year; amounts that cancel give 0.
SELECT period::INTEGER AS year, entity_function, band_group, Blue_White_Collar, m::INTEGER AS month,
       round(coalesce(sum(row_cost) FILTER (year(pay_date) = period AND month(pay_date) = m), 0), 6) AS monthly_cost
FROM ({segment_selections}), range(1, 13) r(m) GROUP BY ALL
