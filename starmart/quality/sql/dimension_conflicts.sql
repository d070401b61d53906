WITH versions AS (
    SELECT 'province' AS dimension, kode_prov AS code, nama_prov AS name,
           CAST(NULL AS VARCHAR) AS province_id, count(*) AS uses
    FROM case_reports
    GROUP BY ALL
    UNION ALL
    SELECT 'district', kode_kab, nama_kab, kode_prov, count(*) FROM case_reports GROUP BY ALL
)
SELECT dimension, code, count(*) OVER same_code AS versions,
       CAST(sum(uses) OVER same_code AS BIGINT) AS row_count,
       name AS main_name, province_id AS main_province_id, uses AS main_rows
FROM versions
WHERE code IS NOT NULL
WINDOW same_code AS (PARTITION BY dimension, code)
QUALIFY count(*) OVER same_code > 1
    AND row_number() OVER (same_code ORDER BY uses DESC, name, province_id) = 1
