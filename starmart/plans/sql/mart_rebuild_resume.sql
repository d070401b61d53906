WITH facts AS (
    SELECT table_name, area_id, period, case_id, sum(value) AS total
    FROM (SELECT case_id, value,
                 unnest(['province_daily', 'province_monthly', 'province_yearly',
                         'district_monthly', 'district_yearly']) AS table_name,
                 unnest([kode_prov, kode_prov, kode_prov, kode_kab, kode_kab]) AS area_id,
                 unnest([tanggal, month, year, month, year]) AS period
          FROM report_counts)
    GROUP BY ALL
)
SELECT table_name, case_id, count(*) AS row_count, count(*) - count(total) AS null_totals,
       CAST(sum(total) AS DOUBLE) AS grand_total
FROM facts
GROUP BY ALL
UNION ALL
SELECT 'dim_province', NULL, count(*), NULL, NULL
FROM (SELECT DISTINCT kode_prov, nama_prov FROM case_reports)
UNION ALL
SELECT 'dim_district', NULL, count(*), NULL, NULL
FROM (SELECT DISTINCT kode_kab, kode_prov, nama_kab FROM case_reports)
UNION ALL
SELECT 'dim_case', NULL, count(*), NULL, NULL FROM catalog_entries
