WITH spellings AS (
    SELECT kode_prov, nama_kab, count(*) AS uses,
           sum(confirmation_meninggal) AS deaths, sum(confirmation_sembuh) AS recovered
    FROM case_reports
    WHERE nama_kab IS NOT NULL
    GROUP BY ALL
)
SELECT kode_prov AS province_id, first(nama_kab ORDER BY uses DESC, nama_kab) AS district_name,
       count(*) AS spellings, CAST(sum(uses) AS BIGINT) AS row_count,
       CAST(sum(deaths) AS BIGINT) AS deaths, CAST(sum(recovered) AS BIGINT) AS recovered
FROM spellings
GROUP BY kode_prov, lower(rtrim(strip_accents(nama_kab), ' '))
