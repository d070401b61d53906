-- The adjusted series is the one whose running total never exceeds any later running total.
WITH running AS (
    SELECT district_id, report_date, coalesce(cases, 0) AS cases,
           sum(coalesce(cases, 0)) OVER (PARTITION BY district_id ORDER BY report_date) AS so_far
    FROM district_days
), capped AS (
    SELECT *, greatest(0, min(so_far) OVER (PARTITION BY district_id
                                            ORDER BY report_date DESC)) AS kept
    FROM running
)
SELECT district_id, report_date, cases,
       CAST(kept - lag(kept, 1, 0) OVER (PARTITION BY district_id ORDER BY report_date)
            AS BIGINT) AS adjusted
FROM capped
QUALIFY adjusted <> cases
