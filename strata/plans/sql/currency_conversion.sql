-- Money totals per pay year in every currency.
WITH t AS (
    SELECT period, sum(base_salary) b, sum(premiums) p, sum(annual_bonus) bo, sum(profit_sharing) ps,
           sum(social_contribution) so, sum(ltips) lt, sum(row_cost) c, sum(absence_cost) ac, sum(fte) f
    FROM ({payroll_costed_lines}) GROUP BY period)
SELECT period, currency, b * r AS total_base_salary, p * r AS total_premiums, bo * r AS total_bonuses,
       ps * r AS total_profit_sharing, so * r AS total_social_contributions, lt * r AS total_ltips, c * r AS total_cost,
       ac * r AS total_absence_costs, CASE WHEN f > 0 THEN c / f ELSE 0 END * r AS fte_costs
FROM t, (SELECT DISTINCT currency, usd_to_currency AS r FROM fx_rates)
