WITH months AS (
    SELECT kode_kab, month, date_trunc('month', day) AS first_day, case_id,
           CAST(sum(value) AS BIGINT) AS total
    FROM report_counts
    WHERE kode_kab IS NOT NULL AND day IS NOT NULL
    GROUP BY ALL
)
SELECT n.kode_kab AS district_id, n.month, n.case_id, n.total,
       m.total AS previous_month, y.total AS previous_year,
       CASE WHEN m.total > 0 THEN (n.total - m.total) / m.total END AS month_change,
       CASE WHEN y.total > 0 THEN (n.total - y.total) / y.total END AS year_change
FROM months n
LEFT JOIN months m ON m.kode_kab = n.kode_kab AND m.case_id = n.case_id
                  AND m.first_day = n.first_day - INTERVAL 1 MONTH
LEFT JOIN months y ON y.kode_kab = n.kode_kab AND y.case_id = n.case_id
                  AND y.first_day = n.first_day - INTERVAL 1 YEAR
