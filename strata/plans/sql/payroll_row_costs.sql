-- Line cost and cost groups.
SELECT row_id, row_cost, base, premiums, bonuses, social, ltips_group AS ltips FROM ({payroll_costed_lines})
