SELECT district_id, report_date + 1 AS gap_start,
       lead(report_date) OVER (PARTITION BY district_id ORDER BY report_date) - 1 AS gap_end,
       CAST(gap_end - report_date AS INTEGER) AS missing_days
FROM district_days
QUALIFY missing_days > 0
