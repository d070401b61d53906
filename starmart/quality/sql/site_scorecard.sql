WITH filed AS (
    SELECT site_code, day, count(*) AS copies, CAST(min(received_at) AS DATE) - day AS days_late
    FROM reports
    GROUP BY site_code, day
), revised AS (
    SELECT DISTINCT site_code, true AS is_revised,
           TRY_CAST(regexp_extract(tanggal, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AS DATE) AS day
    FROM winning_revisions
)
SELECT site_code, strftime(day, '%Y-%m') AS month, count(copies) AS days_reported,
       count(*) FILTER (days_late <= 0) AS days_on_time,
       count(*) FILTER (copies > 1) AS days_resent, count(is_revised) AS days_revised,
       CAST(max(days_late) AS INTEGER) AS longest_delay_days
FROM filed FULL JOIN revised USING (site_code, day)
WHERE site_code IS NOT NULL AND day IS NOT NULL
GROUP BY ALL
