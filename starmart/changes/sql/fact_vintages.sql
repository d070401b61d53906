SELECT kode_prov AS province_id, month, case_id,
       CAST(sum(value) FILTER (days_late <= 0) AS BIGINT) AS at_close,
       CAST(sum(value) FILTER (days_late <= 7) AS BIGINT) AS after_7_days,
       CAST(sum(value) FILTER (days_late <= 30) AS BIGINT) AS after_30_days,
       CAST(sum(value) AS BIGINT) AS final_total
FROM (SELECT *, CAST(received_at AS DATE) - last_day(day) AS days_late FROM report_counts)
WHERE kode_prov IS NOT NULL AND day IS NOT NULL
GROUP BY ALL
