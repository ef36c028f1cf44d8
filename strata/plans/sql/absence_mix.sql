-- Share of each absence type per pay year.
WITH s AS ({payroll_period_sums})
SELECT period, x.absence, x.amount,
       CASE WHEN sick + holiday + other > 0 THEN x.amount / (sick + holiday + other) ELSE 0 END AS share
FROM s, LATERAL (VALUES ('sick_hours', sick), ('holiday_hours', holiday), ('other_absences', other)) x(absence, amount)
