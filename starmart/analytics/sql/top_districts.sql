WITH competing AS (
    SELECT kode_prov, month, case_id, kode_kab, CAST(sum(value) AS BIGINT) AS total
    FROM report_counts
    WHERE kode_prov IS NOT NULL AND kode_kab IS NOT NULL AND day IS NOT NULL
    GROUP BY ALL
    HAVING total > 0
)
SELECT kode_prov AS province_id, month, case_id,
       CAST(row_number() OVER (contest ORDER BY total DESC, kode_kab) AS INTEGER) AS place,
       kode_kab AS district_id, total, total / sum(total) OVER contest AS share
FROM competing
WINDOW contest AS (PARTITION BY kode_prov, month, case_id)
QUALIFY place <= 5
