WITH placed AS (
    SELECT case_id, value,
           unnest(['province_daily', 'province_monthly', 'province_yearly',
                   'district_monthly', 'district_yearly']) AS fact,
           unnest([kode_prov, kode_prov, kode_prov, kode_kab, kode_kab]) AS area_id,
           unnest([tanggal, month, year, month, year]) AS period
    FROM feed_counts
    WHERE is_latest
)
SELECT fact, row_number() OVER (PARTITION BY fact ORDER BY case_id, area_id, period) AS id,
       area_id, case_id, period, CAST(sum(value) AS DOUBLE) AS total
FROM placed
GROUP BY fact, area_id, case_id, period
