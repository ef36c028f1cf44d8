-- Cost growth per entity from 2023 to 2024, missing years as zero.
WITH l AS (SELECT * FROM ({payroll_costed_lines}) WHERE period IN (2023, 2024) AND entity_function IS NOT NULL),
e AS (SELECT entity_function,
             sum(CASE WHEN period = 2023 THEN base_salary ELSE 0 END) o1, sum(CASE WHEN period = 2024 THEN base_salary ELSE 0 END) n1,
             sum(CASE WHEN period = 2023 THEN work_conditions_premium ELSE 0 END) o2, sum(CASE WHEN period = 2024 THEN work_conditions_premium ELSE 0 END) n2,
             sum(CASE WHEN period = 2023 THEN overtime_premium ELSE 0 END) o3, sum(CASE WHEN period = 2024 THEN overtime_premium ELSE 0 END) n3,
             sum(CASE WHEN period = 2023 THEN other_premiums ELSE 0 END) o4, sum(CASE WHEN period = 2024 THEN other_premiums ELSE 0 END) n4,
             sum(CASE WHEN period = 2023 THEN annual_bonus ELSE 0 END) o5, sum(CASE WHEN period = 2024 THEN annual_bonus ELSE 0 END) n5,
             sum(CASE WHEN period = 2023 THEN profit_sharing ELSE 0 END) o6, sum(CASE WHEN period = 2024 THEN profit_sharing ELSE 0 END) n6,
             sum(CASE WHEN period = 2023 THEN social_contribution ELSE 0 END) o7, sum(CASE WHEN period = 2024 THEN social_contribution ELSE 0 END) n7,
             sum(CASE WHEN period = 2023 THEN ltips ELSE 0 END) o8, sum(CASE WHEN period = 2024 THEN ltips ELSE 0 END) n8,
             sum(CASE WHEN period = 2023 THEN row_cost ELSE 0 END) o9, sum(CASE WHEN period = 2024 THEN row_cost ELSE 0 END) n9
      FROM l GROUP BY entity_function),
x AS (SELECT entity_function, v.category, v.old, v.new
      FROM e, LATERAL (VALUES ('base_salary', o1, n1), ('work_conditions_premium', o2, n2), ('overtime_premium', o3, n3),
                              ('other_premiums', o4, n4), ('annual_bonus', o5, n5), ('profit_sharing', o6, n6),
                              ('social_contribution', o7, n7), ('ltips', o8, n8), ('total_cost', o9, n9)) v(category, old, new))
SELECT entity_function, category, old, new,
       CASE WHEN old <> 0 THEN (new - old) / old * 100 WHEN new = 0 THEN 0 ELSE 'inf'::DOUBLE END AS growth_pct,
       CASE WHEN old = 0 AND new <> 0 THEN 'from_zero' WHEN new > old THEN 'up' WHEN new < old THEN 'down' ELSE 'flat' END AS trend
FROM x
