WITH baselines AS (
    SELECT *, count(cases) OVER earlier AS n, sum(cases) OVER earlier AS total,
           sum(CAST(cases AS HUGEINT) * cases) OVER earlier AS squares,
           stddev_samp(cases) OVER earlier AS deviation
    FROM district_days
    WINDOW earlier AS (PARTITION BY district_id ORDER BY report_date
                       RANGE BETWEEN INTERVAL 9 DAY PRECEDING AND INTERVAL 3 DAY PRECEDING)
)
SELECT district_id, report_date, cases, CAST(n AS INTEGER) AS baseline_days,
       total / n AS baseline_mean, deviation AS baseline_sd
FROM baselines
WHERE n >= 5 AND cases >= 10 AND n * cases > total
  AND (n * cases - total) * (n * cases - total) * (n - 1) > 9 * n * (n * squares - total * total)
