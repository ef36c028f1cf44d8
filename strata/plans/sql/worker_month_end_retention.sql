-- Worker snapshot rows dated on a calendar month-end or on the latest date, without repeats.
WITH parsed AS (
    SELECT * REPLACE (
        CASE WHEN regexp_matches(trim(Effective_Date), '^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?$')
             THEN try_strptime(regexp_extract(trim(Effective_Date), '^([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '%Y-%m-%d')::DATE
        END AS Effective_Date)
    FROM worker_snapshots
),
dated AS (SELECT * FROM parsed WHERE Effective_Date IS NOT NULL)
SELECT DISTINCT * FROM dated
WHERE last_day(Effective_Date) = Effective_Date OR Effective_Date = (SELECT max(Effective_Date) FROM dated)
