WITH states AS (
    SELECT kode_kab, day, kode_prov, nama_kab
    FROM reports
    WHERE day IS NOT NULL AND kode_kab IS NOT NULL AND kode_prov IS NOT NULL
      AND nama_kab IS NOT NULL
    GROUP BY kode_kab, day, kode_prov, nama_kab
    QUALIFY row_number() OVER (PARTITION BY kode_kab, day
                               ORDER BY count(*) DESC, kode_prov, nama_kab) = 1
), starts AS (
    SELECT *
    FROM states
    QUALIFY [kode_prov, nama_kab]
            IS DISTINCT FROM lag([kode_prov, nama_kab]) OVER (PARTITION BY kode_kab ORDER BY day)
)
SELECT kode_kab AS district_id, CAST(row_number() OVER in_order AS INTEGER) AS version,
       kode_prov AS province_id, nama_kab AS district_name,
       day AS valid_from, lead(day) OVER in_order AS valid_to, valid_to IS NULL AS is_current
FROM starts
WINDOW in_order AS (PARTITION BY kode_kab ORDER BY day)
