SELECT kode_kab AS district_id, kode_prov AS province_id, nama_kab AS district_name,
       min(received_at) AS first_seen, max(received_at) AS last_seen, count(*) AS row_count
FROM case_reports
GROUP BY ALL
