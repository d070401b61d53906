SELECT kode_prov AS province_id, report_date,
       strftime(report_date, '%Y-%m') AS month, strftime(report_date, '%Y') AS year,
       case_id, CAST(sum(value) AS BIGINT) AS total
FROM report_counts AS r
JOIN date_spellings AS d ON r.tanggal IS NOT DISTINCT FROM d.tanggal
GROUP BY ALL
