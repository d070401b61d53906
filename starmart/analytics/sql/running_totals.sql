SELECT kode_prov AS province_id, day AS report_date, case_id, CAST(sum(value) AS BIGINT) AS total,
       CAST(sum(sum(value)) OVER (PARTITION BY kode_prov, case_id, year(day) ORDER BY day)
            AS BIGINT) AS year_to_date,
       CAST(sum(sum(value)) OVER (PARTITION BY kode_prov, case_id ORDER BY day)
            AS BIGINT) AS cumulative
FROM report_counts
WHERE kode_prov IS NOT NULL AND day IS NOT NULL
GROUP BY kode_prov, day, case_id
