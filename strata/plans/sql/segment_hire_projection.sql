-- Every scenario's projection from each selection's own 2024 payroll.
WITH s AS (SELECT entity_function, band_group, Blue_White_Collar, round(sum(row_cost), 6) AS baseline_cost, sum(fte) AS fte
           FROM ({segment_selections}) WHERE period = 2024 GROUP BY ALL),
p AS (SELECT * FROM ({payroll_plan_rates})),
x AS (SELECT s.*, k.scenario_id,
             (SELECT struct_pack(cost := coalesce(sum(hires * rate8), 0), hired := coalesce(sum(hires), 0),
                                 hiring := coalesce(sum(hires * avg_hiring_cost), 0))
              FROM p WHERE matched AND p.scenario_id = k.scenario_id
                AND (s.entity_function IS NULL OR p.entity_function = s.entity_function)) AS h
      FROM s, (SELECT DISTINCT scenario_id FROM hiring_plans) k)
SELECT scenario_id, entity_function, band_group, Blue_White_Collar, baseline_cost, h.cost::DOUBLE AS hire_cost,
       baseline_cost + h.cost AS total_cost, fte + h.hired AS total_fte,
       CASE WHEN fte + h.hired > 0 THEN (baseline_cost + h.cost) / (fte + h.hired) ELSE 0 END AS fte_costs,
       h.hiring::DOUBLE AS hiring_costs
FROM x
