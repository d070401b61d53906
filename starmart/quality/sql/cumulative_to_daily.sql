WITH kept AS (
    SELECT site_code, day, month, confirmation_cumulative AS counter, confirmation_new
    FROM reports
    WHERE day IS NOT NULL AND site_code IS NOT NULL AND counter IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY site_code, day
        ORDER BY received_at DESC NULLS LAST, counter DESC, confirmation_new DESC NULLS LAST) = 1
), steps AS (
    SELECT *, lag(counter) OVER (PARTITION BY site_code ORDER BY day) AS previous FROM kept
)
SELECT site_code, month, count(*) AS days, count(*) FILTER (2 * counter < previous) AS restarts,
       CAST(sum(CASE WHEN previous IS NULL THEN 0 WHEN 2 * counter < previous THEN counter
                     ELSE counter - previous END) AS BIGINT) AS derived_cases,
       CAST(sum(coalesce(confirmation_new, 0)) AS BIGINT) AS reported_cases
FROM steps
GROUP BY ALL
