WITH placed AS (
    SELECT *,
           CASE WHEN contains(url, '://')
                THEN lower(regexp_extract(url, '://([^/?]*)', 1)) END AS host,
           time_bucket(INTERVAL 5 MINUTE, fetched_at) - to_minutes(unnest([0, 5, 10]))
               AS window_start
    FROM api_responses
)
SELECT host, window_start, count(*) AS fetches,
       count(*) FILTER (status_code IS DISTINCT FROM 200) AS failures,
       count(*) FILTER (attempt > 1) AS retries, failures / fetches AS failure_rate
FROM placed
GROUP BY host, window_start
