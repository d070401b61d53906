SELECT row_number() OVER (ORDER BY case_id, kode_kab, tanggal) AS id,
       kode_kab AS district_id, case_id, tanggal AS date, CAST(sum(value) AS DOUBLE) AS total
FROM report_counts
GROUP BY kode_kab, tanggal, case_id
