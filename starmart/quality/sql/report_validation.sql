SELECT tanggal, r.kode_prov, r.kode_kab, site_code, received_at,
       concat_ws(',',
           CASE WHEN day IS NULL THEN 'bad_date' END,
           CASE WHEN day > CAST(received_at AS DATE) THEN 'future_date' END,
           CASE WHEN '' IN (coalesce(r.kode_prov, ''), coalesce(r.kode_kab, '')) THEN 'no_area' END,
           CASE WHEN r.kode_kab <> '' AND listed.kode_kab IS NULL THEN 'unknown_district' END,
           CASE WHEN r.kode_prov <> listed.kode_prov THEN 'wrong_province' END,
           CASE WHEN list_min(counts) < 0 THEN 'negative_count' END,
           CASE WHEN list_count(counts) = 0 THEN 'no_counts' END) AS reasons
FROM reports r
LEFT JOIN district_register listed ON listed.kode_kab = r.kode_kab
WHERE reasons <> ''
