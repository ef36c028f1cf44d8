-- Headcount bridge per month and function between the months' last snapshots.
WITH m AS (SELECT date_trunc('month', snapshot_date)::DATE AS month, max(snapshot_date) AS snapshot_date FROM worker_snapshots GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY month) AS n FROM m),
s AS (SELECT r.n, c.Corporate_ID AS id, c.Function AS f FROM ({worker_clean_rows}) c JOIN r USING (snapshot_date)
      WHERE c.Worker_Status IS DISTINCT FROM 'Terminated'),
j AS (SELECT coalesce(b.n, a.n + 1) AS n, a.id AS was, b.id AS now, a.f AS f0, b.f AS f1
      FROM s a FULL JOIN s b ON a.id = b.id AND b.n = a.n + 1),
e AS (SELECT n, f0 AS f, 1 AS opening, 0 AS joiners, 0 AS transfers_in, (now IS NULL)::INT AS leavers,
             (now IS NOT NULL AND f0 IS DISTINCT FROM f1)::INT AS transfers_out, 0 AS closing FROM j WHERE was IS NOT NULL
      UNION ALL
      SELECT n, f1, 0, (was IS NULL)::INT, (was IS NOT NULL AND f0 IS DISTINCT FROM f1)::INT, 0, 0, 1 FROM j WHERE now IS NOT NULL)
SELECT month, f AS "Function", sum(opening)::BIGINT AS opening, sum(joiners)::BIGINT AS joiners, sum(transfers_in)::BIGINT AS transfers_in,
       sum(leavers)::BIGINT AS leavers, sum(transfers_out)::BIGINT AS transfers_out, sum(closing)::BIGINT AS closing
FROM e JOIN r USING (n) WHERE n > 1 GROUP BY ALL
