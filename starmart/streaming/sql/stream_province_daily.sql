SELECT kode_prov AS province_id, case_id, tanggal AS date, CAST(sum(value) AS DOUBLE) AS total
FROM report_counts
GROUP BY ALL
