WITH nights AS (
    SELECT run_date, lag(run_date) OVER (ORDER BY run_date) AS night_before
    FROM usable_responses
    GROUP BY run_date
), seen AS (
    SELECT run_date, field,
           CASE kind WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
                     WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS json_type
    FROM feed_values
    WHERE kind <> 'NULL'
)
SELECT nights.run_date, field, json_type,
       count(*) FILTER (seen.run_date = nights.run_date) AS records,
       CASE WHEN night_before IS NOT NULL THEN count(*) - records END AS previous_records,
       CASE WHEN previous_records IS NULL THEN 'first' WHEN previous_records = 0 THEN 'added'
            WHEN records = 0 THEN 'removed' ELSE 'kept' END AS change
FROM nights
JOIN seen ON seen.run_date IN (nights.run_date, night_before)
GROUP BY nights.run_date, night_before, field, json_type
