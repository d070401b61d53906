WITH by_area AS (
    SELECT *, unnest(['district', 'province', 'all']) AS area_level,
           unnest([kode_kab, kode_prov, NULL]) AS area_id
    FROM report_counts
), by_period AS (
    SELECT *, unnest(['day', 'month', 'year', 'all']) AS period_level,
           unnest([tanggal, month, year, NULL]) AS period
    FROM by_area
)
SELECT area_level, period_level, area_id, period, case_id, CAST(sum(value) AS BIGINT) AS total
FROM by_period
WHERE NOT (area_level = 'district' AND period_level = 'day')
GROUP BY ALL
