WITH named AS (
    SELECT *, count(nama_kab) OVER (PARTITION BY kode_kab, month, nama_kab) AS uses FROM reports
)
SELECT kode_kab AS district_id, month,
       first(nama_kab ORDER BY uses DESC, nama_kab) AS district_name,
       CAST(sum(COLUMNS('_(dikarantina|discarded|meninggal|sembuh|diisolasi)$')) AS BIGINT)
FROM named
GROUP BY kode_kab, month
