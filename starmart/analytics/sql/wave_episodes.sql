WITH high AS (
    SELECT *, lag(week_start) OVER (PARTITION BY district_id ORDER BY week_start) AS week_before
    FROM district_weeks
    WHERE incidence >= 100
), runs AS (
    SELECT *, count(*) FILTER (week_before IS DISTINCT FROM week_start - 7)
              OVER (PARTITION BY district_id ORDER BY week_start) AS run
    FROM high
)
SELECT district_id, min(week_start) AS first_week, max(week_start) AS last_week,
       CAST(count(*) AS INTEGER) AS weeks, CAST(sum(cases) AS BIGINT) AS cases,
       first(week_start ORDER BY cases DESC, week_start) AS peak_week, max(cases) AS peak_cases
FROM runs
GROUP BY district_id, run
HAVING count(*) >= 2
