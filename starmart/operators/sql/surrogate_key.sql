SELECT row_number() OVER (ORDER BY site_code, tanggal) AS id, site_code, tanggal
FROM case_reports
GROUP BY site_code, tanggal
