WITH districts AS (
    SELECT *, count(*) OVER (PARTITION BY kode_kab) AS dimension_rows
    FROM (SELECT DISTINCT kode_kab, kode_prov, nama_kab FROM case_reports)
    QUALIFY row_number() OVER (
        PARTITION BY kode_kab
        ORDER BY CAST(kode_prov IS NULL AS INTEGER) + CAST(nama_kab IS NULL AS INTEGER),
                 kode_prov, nama_kab) = 1
)
SELECT d.kode_kab AS district_id, year, split_part(status_detail, '_', 1) AS status_name,
       d.nama_kab AS district_name, d.kode_prov AS province_id, dimension_rows,
       CAST(sum(value) AS DOUBLE) AS total
FROM report_counts c
JOIN catalog_entries USING (case_id)
JOIN districts d ON d.kode_kab IS NOT DISTINCT FROM c.kode_kab
GROUP BY ALL
