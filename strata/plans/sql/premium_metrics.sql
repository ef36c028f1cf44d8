-- Premium totals, share and paid premium per overtime hour per pay year.
SELECT period, work_conditions_premium + overtime_premium + other_premiums AS total_premiums,
       work_conditions_premium, overtime_premium, other_premiums, overtime AS overtime_hours,
       CASE WHEN cost > 0 THEN (work_conditions_premium + overtime_premium + other_premiums) / cost ELSE 0 END * 100 AS premium_share_pct,
       CASE WHEN overtime > 0 THEN overtime_premium / overtime ELSE 0 END AS premium_per_overtime_hour
FROM ({payroll_period_sums})
