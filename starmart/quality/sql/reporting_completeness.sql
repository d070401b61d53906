WITH calendar AS (
    SELECT generate_series(min(CAST(received_at AS DATE)), max(CAST(received_at AS DATE)),
                           INTERVAL 1 DAY) AS days
    FROM case_reports
), due AS (
    SELECT kode_prov, kode_kab, CAST(unnest((SELECT days FROM calendar)) AS DATE) AS day
    FROM district_register
    WHERE merged_into IS NULL AND kode_prov IS NOT NULL
)
SELECT due.kode_prov AS province_id, due.day AS report_date,
       count(DISTINCT due.kode_kab) AS expected, count(DISTINCT r.kode_kab) AS reported,
       count(DISTINCT r.kode_kab) FILTER (received_at < due.day + 1) AS on_time,
       reported / expected AS completeness
FROM due
LEFT JOIN reports r ON r.kode_kab = due.kode_kab AND r.day = due.day
GROUP BY due.kode_prov, due.day
