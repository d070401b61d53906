SELECT kode_kab AS district_id, month, count(*) AS row_count,
       CAST(sum(confirmation_meninggal) AS BIGINT) AS deaths,
       CAST(sum(confirmation_sembuh) AS BIGINT) AS recovered
FROM (SELECT DISTINCT * FROM reports)
GROUP BY ALL
